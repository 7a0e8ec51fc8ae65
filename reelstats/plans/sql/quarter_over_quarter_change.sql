-- Each group's rentals and late share in 2005-Q2 against 2005-Q3.
WITH b AS (SELECT * FROM ({quarter_summaries}) s WHERE tag = '2005-Q2'),
     a AS (SELECT * FROM ({quarter_summaries}) s WHERE tag = '2005-Q3')
SELECT CASE WHEN b.tag IS NOT NULL THEN b.film_id ELSE a.film_id END AS film_id,
       CASE WHEN b.tag IS NOT NULL THEN b.genre_name ELSE a.genre_name END AS genre_name,
       CASE WHEN b.tag IS NOT NULL THEN b.title ELSE a.title END AS title,
       CASE WHEN b.tag IS NOT NULL THEN b.rental_duration ELSE a.rental_duration END AS rental_duration,
       coalesce(b.times_rented, 0)::INTEGER AS rented_before,
       coalesce(a.times_rented, 0)::INTEGER AS rented_after,
       (coalesce(a.times_rented, 0) - coalesce(b.times_rented, 0))::INTEGER AS rented_change,
       b.percentage_returned_late AS late_pct_before,
       a.percentage_returned_late AS late_pct_after
FROM b FULL OUTER JOIN a
  ON b.film_id IS NOT DISTINCT FROM a.film_id AND b.title IS NOT DISTINCT FROM a.title
 AND b.genre_name IS NOT DISTINCT FROM a.genre_name AND b.rental_duration IS NOT DISTINCT FROM a.rental_duration
