-- Rentals named by two or more payments.
SELECT rental_id, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(15,2) AS total_amount
FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) >= 2
