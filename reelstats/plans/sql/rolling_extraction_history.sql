-- The stored daily history of trailing 90-day summaries.
SELECT tag AS as_of, * EXCLUDE (tag) FROM ({daily_summaries}) s
