-- Once drained, the summary built from streamed rentals equals the window's summary.
SELECT * FROM ({summary_report}) s
