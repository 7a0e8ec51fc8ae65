-- Summary figures of rows d(tag, ...) grouped by tag and the four summary keys.
, g AS (
  SELECT tag, film_id, genre_name, title, rental_duration,
         count(film_id) AS rented,
         count(*) FILTER (WHERE amount_paid > rental_rate) AS late,
         sum(days_rented)::BIGINT AS ds, count(days_rented) AS dn,
         sum(CASE WHEN amount_paid > rental_rate THEN days_rented - rental_duration END)::BIGINT AS ls,
         count(CASE WHEN amount_paid > rental_rate THEN days_rented - rental_duration END) AS ln
  FROM d GROUP BY tag, film_id, genre_name, title, rental_duration
)
SELECT tag, film_id, genre_name, title, rental_duration,
       rented::INTEGER AS times_rented, late::INTEGER AS times_returned_late,
       CASE WHEN dn > 0 THEN (sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)))::DECIMAL(10,0) END AS average_days_rented,
       coalesce(CASE WHEN ln > 0 THEN (sign(ls) * ((2 * abs(ls) + ln) // (2 * ln)))::DECIMAL(10,0) END,
                0)::DECIMAL(10,0) AS average_days_returned_late,
       CASE WHEN rented <> 0 THEN (((20000 * late + rented) // (2 * rented))::DECIMAL(12,0) / 100)::DECIMAL(5,2)
            ELSE 0.00 END::DECIMAL(5,2) AS percentage_returned_late
FROM g
