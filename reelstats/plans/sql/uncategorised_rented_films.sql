-- Films rented and paid for in the window with no existing genre.
SELECT f.film_id, f.title, count(DISTINCT r.rental_id)::BIGINT AS rentals
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE r.return_date BETWEEN TIMESTAMP '2005-05-24 00:00:00' AND TIMESTAMP '2005-08-23 00:00:00'
  AND EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
  AND NOT EXISTS (SELECT 1 FROM film_category fc JOIN category c ON c.category_id = fc.category_id
                  WHERE fc.film_id = f.film_id)
GROUP BY f.film_id, f.title
