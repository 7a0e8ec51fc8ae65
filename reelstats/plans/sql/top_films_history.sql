-- The top ten of every stored day.
SELECT as_of, ranking, film_id, genre_name, title, rental_duration, times_rented, times_returned_late,
       average_days_rented, average_days_returned_late, percentage_returned_late
FROM (SELECT tag AS as_of, *, CAST(row_number() OVER (PARTITION BY tag ORDER BY times_rented DESC,
              film_id ASC NULLS LAST, genre_name ASC NULLS LAST, title ASC NULLS LAST,
              rental_duration ASC NULLS LAST) AS INTEGER) AS ranking
      FROM ({daily_summaries}) s) x
WHERE ranking <= 10
