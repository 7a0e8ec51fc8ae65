-- Trailing 90-day summary rows for every as_of day from 2005-08-01 to 2005-08-31.
WITH days AS (
  SELECT CAST(t.day AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2005-08-01', TIMESTAMP '2005-08-31', INTERVAL 1 DAY) t(day)
), d AS (
  SELECT days.as_of AS tag, r.* EXCLUDE (return_date)
  FROM ({returned_detail}) r
  JOIN days ON r.return_date BETWEEN CAST(days.as_of - INTERVAL 90 DAY AS TIMESTAMP)
                                 AND CAST(days.as_of AS TIMESTAMP)
)
{summary_by_tag}
