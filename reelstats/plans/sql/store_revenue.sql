-- Rentals, payments and revenue per store, each payment counted with one genre only.
WITH d AS ({detailed_report}), kept AS (
  SELECT * FROM d
  WHERE category_id IS NOT DISTINCT FROM (
    SELECT min(category_id) FROM d d2
    WHERE d2.rental_id IS NOT DISTINCT FROM d.rental_id AND d2.film_id IS NOT DISTINCT FROM d.film_id)
)
SELECT store_id, count(DISTINCT rental_id)::BIGINT AS rentals, count(*)::BIGINT AS payments,
       sum(amount_paid)::DECIMAL(15,2) AS revenue
FROM kept GROUP BY store_id
