-- Whole days held per rental, rounded half away from zero at twelve hours.
SELECT rental_id,
       CAST(sign(m) * ((2 * abs(m) + 1440) // 2880) AS SMALLINT) AS days_rented
FROM (SELECT rental_id,
             (extract(day FROM (return_date - rental_date)) * 1440
              + extract(hour FROM (return_date - rental_date)) * 60
              + extract(minute FROM (return_date - rental_date)))::BIGINT AS m
      FROM rental) r
