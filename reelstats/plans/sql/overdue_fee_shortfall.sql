-- Per film, payments held beyond the allowed duration but paid no more than the rate,
-- each payment counted with one genre only; overdue days priced at 1.00 per day.
WITH d AS ({detailed_report}), kept AS (
  SELECT * FROM d
  WHERE category_id IS NOT DISTINCT FROM (
    SELECT min(category_id) FROM d d2
    WHERE d2.rental_id IS NOT DISTINCT FROM d.rental_id AND d2.film_id IS NOT DISTINCT FROM d.film_id)
), rows AS (
  SELECT *, days_rented::INTEGER - rental_duration::INTEGER AS over FROM kept
  WHERE days_rented::INTEGER - rental_duration::INTEGER > 0 AND amount_paid <= rental_rate
)
SELECT film_id, title, count(DISTINCT rental_id)::BIGINT AS rentals, count(*)::BIGINT AS payments,
       sum(over)::BIGINT AS overdue_days, (sum(over) * 1.00)::DECIMAL(18,2) AS fee_shortfall
FROM rows GROUP BY film_id, title
