-- Joined rows of the window breaking a declared limit, once per broken rule.
WITH joined AS (
  SELECT r.rental_id, i.store_id, c.category_id, f.film_id, f.title, c.name AS genre_name,
         f.release_year, f.length, f.rating, f.rental_rate, p.amount AS amount_paid, f.rental_duration,
         CAST(sign(m) * ((2 * abs(m) + 1440) // 2880) AS SMALLINT) AS days_rented
  FROM (SELECT *, (extract(day FROM (return_date - rental_date)) * 1440
                   + extract(hour FROM (return_date - rental_date)) * 60
                   + extract(minute FROM (return_date - rental_date)))::BIGINT AS m
        FROM rental
        WHERE return_date BETWEEN TIMESTAMP '2005-05-24 00:00:00' AND TIMESTAMP '2005-08-23 00:00:00') r
  JOIN payment p ON p.rental_id = r.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id
)
SELECT *, 'title_too_long' AS reason FROM joined WHERE length(title) > 255
UNION ALL
SELECT *, 'genre_name_too_long' FROM joined WHERE length(genre_name) > 25
UNION ALL
SELECT *, 'rating_unknown' FROM joined WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
