-- The stored quarterly history: one summary per quarter with returns.
SELECT tag AS quarter, * EXCLUDE (tag) FROM ({quarter_summaries}) s
