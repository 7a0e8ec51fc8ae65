-- Summary rows per calendar quarter, each quarter a window from its first to its last day.
WITH quarters AS (
  SELECT DISTINCT date_trunc('quarter', return_date)::DATE AS first_day FROM rental WHERE return_date IS NOT NULL
), q AS (
  SELECT strftime(first_day, '%Y') || '-Q' || CAST(quarter(first_day) AS VARCHAR) AS quarter,
         CAST(first_day AS TIMESTAMP) AS lo,
         CAST((first_day + INTERVAL 3 MONTH - INTERVAL 1 DAY) AS TIMESTAMP) AS hi
  FROM quarters
), d AS (
  SELECT q.quarter AS tag, r.* EXCLUDE (return_date)
  FROM ({returned_detail}) r JOIN q ON r.return_date BETWEEN q.lo AND q.hi
)
{summary_by_tag}
