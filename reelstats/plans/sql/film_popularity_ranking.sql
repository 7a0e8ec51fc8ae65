-- Every summary row numbered by popularity, with competition ranks.
SELECT CAST(row_number() OVER (ORDER BY times_rented DESC, film_id ASC NULLS LAST, genre_name ASC NULLS LAST,
            title ASC NULLS LAST, rental_duration ASC NULLS LAST) AS INTEGER) AS ordinal,
       CAST(rank() OVER (ORDER BY times_rented DESC) AS INTEGER) AS ranking,
       film_id, genre_name, title, rental_duration, times_rented
FROM ({summary_report}) s
