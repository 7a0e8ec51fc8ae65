-- Stored rows of films other than 1, plus film 1's rows from the changed detail.
SELECT * FROM ({summary_report}) s WHERE film_id IS DISTINCT FROM 1
UNION ALL
SELECT * FROM ({summary_after_changes}) n WHERE film_id = 1
