-- Films named by any before or after image of the clean feed.
SELECT DISTINCT film_id FROM (
  SELECT "before".film_id AS film_id FROM ({clean_change_feed}) f WHERE "before" IS NOT NULL
  UNION ALL
  SELECT "after".film_id FROM ({clean_change_feed}) f WHERE "after" IS NOT NULL) ids
