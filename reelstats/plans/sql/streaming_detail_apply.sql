-- Once drained, the streamed detail equals the detail after all changes.
SELECT * FROM ({apply_detail_changes}) d
