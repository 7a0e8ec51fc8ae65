WITH span AS (
  SELECT i.film_id, i.store_id, r.inventory_id, greatest(r.rental_date, TIMESTAMP '{window_start}') AS s,
    least(coalesce(r.return_date, TIMESTAMP '{window_end}'), TIMESTAMP '{window_end}') AS e
  FROM rental r JOIN inventory i USING (inventory_id)
  WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
spans AS (SELECT * FROM span WHERE s < e),
reach AS (
  SELECT *, max(e) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM spans),
island AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR before < s) OVER (PARTITION BY inventory_id ORDER BY s, e) AS k FROM reach),
loan AS (SELECT film_id, store_id, min(s) AS s, max(e) AS e FROM island GROUP BY film_id, store_id, inventory_id, k),
turn AS (
  SELECT film_id, store_id, t, sum(d) AS d FROM (
    SELECT film_id, store_id, s AS t, 1 AS d FROM loan UNION ALL SELECT film_id, store_id, e, -1 FROM loan)
  GROUP BY ALL),
state AS (
  SELECT film_id, store_id, sum(d) OVER w AS n, epoch_us(coalesce(lead(t) OVER w, TIMESTAMP '{window_end}')) - epoch_us(t) AS us
  FROM turn WINDOW w AS (PARTITION BY film_id, store_id ORDER BY t)),
held AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL)
SELECT h.film_id, h.store_id, any_value(f.title) AS title, h.copies,
  coalesce(max(n) FILTER (WHERE us > 0), 0)::BIGINT AS peak_out,
  (coalesce(sum(us) FILTER (WHERE n = h.copies), 0) // 1000000)::BIGINT AS seconds_none_left
FROM held h LEFT JOIN state s ON h.film_id = s.film_id AND h.store_id = s.store_id LEFT JOIN film f ON f.film_id = h.film_id
GROUP BY h.film_id, h.store_id, h.copies
