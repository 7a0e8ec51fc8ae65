-- The window's summary, with each group's rentals as of the last load (2005-08-23 00:00:00).
WITH earlier AS (
  SELECT f.film_id, c.name AS genre_name, f.title, f.rental_duration, count(*) AS rented
  FROM rental r
  JOIN payment p ON p.rental_id = r.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id
  WHERE r.last_update <= TIMESTAMP '2005-08-23 00:00:00' AND p.payment_date <= TIMESTAMP '2005-08-23 00:00:00'
    AND r.return_date BETWEEN TIMESTAMP '{window_start} 00:00:00' AND TIMESTAMP '{window_end} 00:00:00'
  GROUP BY ALL
)
SELECT s.*, coalesce(e.rented, 0)::INTEGER AS times_rented_before
FROM ({summary_report}) s
LEFT JOIN earlier e ON e.film_id IS NOT DISTINCT FROM s.film_id AND e.genre_name IS NOT DISTINCT FROM s.genre_name
  AND e.title IS NOT DISTINCT FROM s.title AND e.rental_duration IS NOT DISTINCT FROM s.rental_duration
