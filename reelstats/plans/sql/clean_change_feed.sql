-- Each change_id once, keeping only changes whose images fit their op.
SELECT change_id, change_ts, op, "before", "after"
FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY change_ts) AS copy_no
      FROM detail_changes) c
WHERE copy_no = 1
  AND ((op = 'INSERT' AND "before" IS NULL AND "after" IS NOT NULL)
    OR (op = 'DELETE' AND "before" IS NOT NULL AND "after" IS NULL)
    OR (op = 'UPDATE' AND "before" IS NOT NULL AND "after" IS NOT NULL))
