-- Summary rows counted late whose late returns came back early on average.
SELECT * FROM ({summary_report}) s WHERE times_returned_late > 0 AND average_days_returned_late < 0
