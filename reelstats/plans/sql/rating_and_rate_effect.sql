-- Between-group over total sum of squares of the rentals per film, for each factor.
WITH films AS (
  SELECT film_id, any_value(rating) AS rating, any_value(rental_rate) AS rate, count(DISTINCT rental_id)::DOUBLE AS y
  FROM ({detailed_report}) d WHERE film_id IS NOT NULL GROUP BY film_id
), beside AS (
  SELECT 'rating' AS factor, y, avg(y) OVER () AS m, avg(y) OVER (PARTITION BY rating) AS g,
         dense_rank() OVER (ORDER BY rating) AS k FROM films
  UNION ALL SELECT 'rental_rate', y, avg(y) OVER (), avg(y) OVER (PARTITION BY rate), dense_rank() OVER (ORDER BY rate) FROM films
  UNION ALL SELECT 'both', y, avg(y) OVER (), avg(y) OVER (PARTITION BY rating, rate),
         dense_rank() OVER (ORDER BY rating, rate) FROM films
)
SELECT factor, count(*)::BIGINT AS films, max(k)::BIGINT AS groups,
       sum((g - m) ** 2) / nullif(sum((y - m) ** 2), 0) AS explained
FROM beside GROUP BY factor
