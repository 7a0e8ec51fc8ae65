-- Detail report of a return window (default 2005-05-24 .. 2005-08-23): the five inner joins, the return
-- window on the rental, days held rounded at twelve hours, and rows breaking the
-- declared text limits or the rating list left out.
WITH joined AS (
  SELECT r.rental_id, i.store_id, c.category_id, f.film_id, f.title, c.name AS genre_name,
         f.release_year, f.length, f.rating, f.rental_rate, p.amount AS amount_paid,
         f.rental_duration,
         CAST(sign(m) * ((2 * abs(m) + 1440) // 2880) AS SMALLINT) AS days_rented
  FROM (SELECT *,
               (extract(day FROM (return_date - rental_date)) * 1440
                + extract(hour FROM (return_date - rental_date)) * 60
                + extract(minute FROM (return_date - rental_date)))::BIGINT AS m
        FROM rental
        WHERE return_date BETWEEN TIMESTAMP '{window_start} 00:00:00' AND TIMESTAMP '{window_end} 00:00:00') r
  JOIN payment p ON p.rental_id = r.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id
)
SELECT * FROM joined
WHERE NOT coalesce(length(title) > 255, false)
  AND NOT coalesce(length(genre_name) > 25, false)
  AND (rating IS NULL OR rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))
