-- Each film with each of its existing genres.
SELECT f.film_id, c.category_id, f.title, c.name AS genre_name
FROM film_category fc JOIN film f ON f.film_id = fc.film_id JOIN category c ON c.category_id = fc.category_id
