-- The ten most rented summary rows, ties broken by the four keys (NULLs last).
SELECT CAST(row_number() OVER (ORDER BY times_rented DESC, film_id ASC NULLS LAST,
         genre_name ASC NULLS LAST, title ASC NULLS LAST, rental_duration ASC NULLS LAST) AS INTEGER) AS ranking,
       *
FROM ({summary_report}) s
ORDER BY ranking
LIMIT 10
