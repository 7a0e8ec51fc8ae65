-- Once drained, the streamed summary equals the summary after all changes.
SELECT * FROM ({summary_after_changes}) s
