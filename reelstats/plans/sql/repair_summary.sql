-- The repaired summary is the summary of the changed detail.
SELECT * FROM ({summary_after_changes}) s
