-- Groups whose summary differs between the window's detail and the changed detail.
SELECT coalesce(b.film_id, a.film_id) AS film_id,
       CASE WHEN b.times_rented IS NOT NULL THEN b.genre_name ELSE a.genre_name END AS genre_name,
       CASE WHEN b.times_rented IS NOT NULL THEN b.title ELSE a.title END AS title,
       CASE WHEN b.times_rented IS NOT NULL THEN b.rental_duration ELSE a.rental_duration END AS rental_duration,
       CASE WHEN b.times_rented IS NULL THEN 'added' WHEN a.times_rented IS NULL THEN 'removed'
            ELSE 'changed' END AS status
FROM ({summary_report}) b
FULL OUTER JOIN ({summary_after_changes}) a
  ON b.film_id IS NOT DISTINCT FROM a.film_id AND b.title IS NOT DISTINCT FROM a.title
 AND b.genre_name IS NOT DISTINCT FROM a.genre_name AND b.rental_duration IS NOT DISTINCT FROM a.rental_duration
WHERE b.times_rented IS NULL OR a.times_rented IS NULL
   OR b.times_rented <> a.times_rented OR b.times_returned_late <> a.times_returned_late
   OR b.average_days_rented IS DISTINCT FROM a.average_days_rented
   OR b.average_days_returned_late IS DISTINCT FROM a.average_days_returned_late
   OR b.percentage_returned_late <> a.percentage_returned_late
