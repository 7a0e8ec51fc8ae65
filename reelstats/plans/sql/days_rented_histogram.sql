-- Detail rows per genre and whole days held.
SELECT genre_name, days_rented, count(*)::BIGINT AS detail_rows
FROM ({detailed_report}) d GROUP BY genre_name, days_rented
