-- Detail rows of film 1.
SELECT * FROM ({detailed_report}) d WHERE film_id = 1
