-- The summary after every detail row of the first rental is paid 0.99.
WITH w AS ({detailed_report}), d AS (
  SELECT rental_id, store_id, category_id, film_id, title, genre_name, release_year, length, rating, rental_rate,
         CASE WHEN rental_id = (SELECT min(rental_id) FROM w) THEN 0.99::DECIMAL(5,2) ELSE amount_paid END
           AS amount_paid, rental_duration, days_rented
  FROM w
)
{summary_of_d}
