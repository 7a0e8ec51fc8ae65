-- For each film, the ten others with the largest share of customers in common.
WITH seen AS (
  SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)
), films AS (
  SELECT film_id, count(*) AS n FROM seen GROUP BY film_id
), pairs AS (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared_customers
  FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
  GROUP BY ALL
), shares AS (
  SELECT p.*, shared_customers / (f.n + o.n - shared_customers)::DOUBLE AS similarity
  FROM pairs p JOIN films f ON f.film_id = p.film_id JOIN films o ON o.film_id = p.other_film_id
)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id)::INTEGER AS ranking,
       other_film_id, shared_customers, similarity
FROM shares
QUALIFY ranking <= 10
