-- Rentals returned in the window that no payment names.
SELECT rental_id, inventory_id, rental_date, return_date FROM rental r
WHERE return_date BETWEEN TIMESTAMP '2005-05-24 00:00:00' AND TIMESTAMP '2005-08-23 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
