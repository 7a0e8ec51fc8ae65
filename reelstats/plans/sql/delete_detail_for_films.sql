-- The window's summary without the groups of film 1.
SELECT * FROM ({summary_report}) s WHERE film_id IS DISTINCT FROM 1
