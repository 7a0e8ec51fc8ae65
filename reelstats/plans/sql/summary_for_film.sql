-- Summary rows of film 1.
SELECT * FROM ({summary_report}) s WHERE film_id = 1
