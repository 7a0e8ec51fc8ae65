-- Popularity and late returns per genre, from the detail rows.
WITH d AS ({detailed_report}), g AS (
  SELECT genre_name, count(DISTINCT film_id) AS films,
         count(film_id) AS rented,
         count(film_id) FILTER (WHERE amount_paid > rental_rate) AS late,
         sum(days_rented)::BIGINT AS ds, count(days_rented) AS dn
  FROM d GROUP BY genre_name
)
SELECT genre_name, films::BIGINT AS films, rented::BIGINT AS times_rented, late::BIGINT AS times_returned_late,
       CASE WHEN dn > 0 THEN (sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)))::DECIMAL(10,0) END AS average_days_rented,
       CASE WHEN rented <> 0 THEN (((20000 * late + rented) // (2 * rented))::DECIMAL(12,0) / 100)::DECIMAL(5,2)
            ELSE 0.00 END::DECIMAL(5,2) AS percentage_returned_late
FROM g
