-- Each malformed change once; a feed read in one go is one batch, number 0.
SELECT DISTINCT change_id, change_ts, op, "before", "after", 'malformed_change' AS reason, 0::BIGINT AS epoch
FROM detail_changes
WHERE NOT coalesce((op = 'INSERT' AND "before" IS NULL AND "after" IS NOT NULL)
                OR (op = 'DELETE' AND "before" IS NOT NULL AND "after" IS NULL)
                OR (op = 'UPDATE' AND "before" IS NOT NULL AND "after" IS NOT NULL), false)
