-- Rentals out at 2005-08-23 00:00:00 with whole days out and whether overdue.
SELECT r.rental_id, f.film_id, r.rental_date,
       CAST(sign(m) * ((2 * abs(m) + 1440) // 2880) AS INTEGER) AS days_out,
       CAST(sign(m) * ((2 * abs(m) + 1440) // 2880) AS INTEGER) > f.rental_duration AS overdue
FROM (SELECT *, (extract(day FROM (TIMESTAMP '2005-08-23 00:00:00' - rental_date)) * 1440
                 + extract(hour FROM (TIMESTAMP '2005-08-23 00:00:00' - rental_date)) * 60
                 + extract(minute FROM (TIMESTAMP '2005-08-23 00:00:00' - rental_date)))::BIGINT AS m
      FROM rental
      WHERE rental_date <= TIMESTAMP '2005-08-23 00:00:00'
        AND (return_date IS NULL OR return_date > TIMESTAMP '2005-08-23 00:00:00')) r
LEFT JOIN (SELECT i.inventory_id, f.film_id, f.rental_duration
           FROM inventory i JOIN film f ON f.film_id = i.film_id) f ON f.inventory_id = r.inventory_id
