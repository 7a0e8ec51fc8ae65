WITH r AS (
  SELECT f.rental_duration, coalesce(r.return_date <= TIMESTAMP '2005-08-23', false) AS back,
    round(date_diff('second', r.rental_date, CASE WHEN r.return_date <= TIMESTAMP '2005-08-23' THEN r.return_date
      ELSE TIMESTAMP '2005-08-23' END) // 60 / 1440.0)::INT AS days_rented
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2005-08-23' AND f.rental_duration IS NOT NULL
    AND (r.return_date IS NULL OR r.return_date >= r.rental_date)),
c AS (
  SELECT a.rental_duration, a.days_rented, a.returned,
    (SELECT count(*) FROM r WHERE r.rental_duration = a.rental_duration AND r.days_rented >= a.days_rented) AS at_risk
  FROM (SELECT rental_duration, days_rented, count(*) FILTER (WHERE back) AS returned FROM r GROUP BY ALL) a
  WHERE a.returned > 0)
SELECT rental_duration, days_rented, returned, at_risk,
  product(1 - returned / at_risk::DOUBLE) OVER (PARTITION BY rental_duration ORDER BY days_rented) AS share_still_out
FROM c
