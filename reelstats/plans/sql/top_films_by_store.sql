-- The ten most rented per-store summary rows of each store.
SELECT store_id, ranking, film_id, genre_name, title, rental_duration, times_rented, times_returned_late,
       average_days_rented, average_days_returned_late, percentage_returned_late
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY times_rented DESC,
              film_id ASC NULLS LAST, genre_name ASC NULLS LAST, title ASC NULLS LAST,
              rental_duration ASC NULLS LAST) AS INTEGER) AS ranking
      FROM ({store_film_summary}) s) x
WHERE ranking <= 10
