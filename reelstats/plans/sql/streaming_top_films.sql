-- Once drained, the streamed top list is the top ten of the summary after all changes.
SELECT CAST(row_number() OVER (ORDER BY times_rented DESC, film_id ASC NULLS LAST,
         genre_name ASC NULLS LAST, title ASC NULLS LAST, rental_duration ASC NULLS LAST) AS INTEGER) AS ranking,
       *
FROM ({summary_after_changes}) s
ORDER BY ranking
LIMIT 10
