-- Rows breaking each source rule, counted with repeats (distinct ids for malformed changes).
WITH counts AS (
  SELECT 'category' AS table_name, 'name_too_long' AS rule, count(*) FILTER (WHERE length(name) > 25) AS n FROM category
  UNION ALL SELECT 'film', 'rating_unknown',
         count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) FROM film
  UNION ALL SELECT 'film', 'title_too_long', count(*) FILTER (WHERE length(title) > 255) FROM film
  UNION ALL SELECT 'film_category', 'unknown_film', count(*) FROM film_category fc
            WHERE NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = fc.film_id)
  UNION ALL SELECT 'film_category', 'unknown_category', count(*) FROM film_category fc
            WHERE NOT EXISTS (SELECT 1 FROM category c WHERE c.category_id = fc.category_id)
  UNION ALL SELECT 'inventory', 'unknown_film', count(*) FROM inventory i
            WHERE NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = i.film_id)
  UNION ALL SELECT 'rental', 'null_inventory', count(*) FILTER (WHERE inventory_id IS NULL) FROM rental
  UNION ALL SELECT 'rental', 'unknown_inventory', count(*) FROM rental r
            WHERE inventory_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
  UNION ALL SELECT 'rental', 'not_returned', count(*) FILTER (WHERE return_date IS NULL) FROM rental
  UNION ALL SELECT 'rental', 'returned_before_rented', count(*) FILTER (WHERE return_date < rental_date) FROM rental
  UNION ALL SELECT 'payment', 'null_rental', count(*) FILTER (WHERE rental_id IS NULL) FROM payment
  UNION ALL SELECT 'payment', 'unknown_rental', count(*) FROM payment p
            WHERE rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
  UNION ALL SELECT 'payment', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM payment
  UNION ALL SELECT 'payment', 'negative_amount', count(*) FILTER (WHERE amount < 0) FROM payment
  UNION ALL SELECT 'detail_changes', 'repeated_change', count(*) - count(DISTINCT change_id) FROM detail_changes
  UNION ALL SELECT 'detail_changes', 'malformed_change', count(DISTINCT change_id) FROM detail_changes
            WHERE NOT coalesce((op = 'INSERT' AND "before" IS NULL AND "after" IS NOT NULL)
                            OR (op = 'DELETE' AND "before" IS NOT NULL AND "after" IS NULL)
                            OR (op = 'UPDATE' AND "before" IS NOT NULL AND "after" IS NOT NULL), false)
)
SELECT table_name, rule, n::BIGINT AS bad_rows FROM counts
