-- (detail + after images) - before images as multisets: each distinct row keeps
-- max(count in detail + count as after image - count as before image, 0) copies.
WITH f AS (SELECT * FROM ({clean_change_feed}) c WHERE TRUE),
u AS (
  SELECT rental_id, store_id, category_id, film_id, title, genre_name, release_year, length, rating, rental_rate, amount_paid, rental_duration, days_rented, 1 AS w FROM ({detailed_report}) d
  UNION ALL SELECT "after".rental_id AS rental_id, "after".store_id AS store_id, "after".category_id AS category_id, "after".film_id AS film_id, "after".title AS title, "after".genre_name AS genre_name, "after".release_year AS release_year, "after".length AS length, "after".rating AS rating, "after".rental_rate AS rental_rate, "after".amount_paid AS amount_paid, "after".rental_duration AS rental_duration, "after".days_rented AS days_rented, 1 FROM f WHERE "after" IS NOT NULL
  UNION ALL SELECT "before".rental_id AS rental_id, "before".store_id AS store_id, "before".category_id AS category_id, "before".film_id AS film_id, "before".title AS title, "before".genre_name AS genre_name, "before".release_year AS release_year, "before".length AS length, "before".rating AS rating, "before".rental_rate AS rental_rate, "before".amount_paid AS amount_paid, "before".rental_duration AS rental_duration, "before".days_rented AS days_rented, -1 FROM f WHERE "before" IS NOT NULL
), net AS (
  SELECT rental_id, store_id, category_id, film_id, title, genre_name, release_year, length, rating, rental_rate, amount_paid, rental_duration, days_rented, sum(w)::BIGINT AS n FROM u GROUP BY ALL HAVING sum(w) > 0
)
SELECT rental_id, store_id, category_id, film_id, title, genre_name, release_year, length, rating, rental_rate, amount_paid, rental_duration, days_rented FROM (SELECT *, unnest(range(n)) AS copy_no FROM net) x
