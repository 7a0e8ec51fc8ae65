-- The three most rented summary rows of each genre.
SELECT genre_name, ranking, film_id, title, rental_duration, times_rented, percentage_returned_late
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY genre_name ORDER BY times_rented DESC,
              film_id ASC NULLS LAST, genre_name ASC NULLS LAST, title ASC NULLS LAST,
              rental_duration ASC NULLS LAST) AS INTEGER) AS ranking
      FROM ({summary_report}) s) x
WHERE ranking <= 3
