-- The stored summary after the reload equals the summary of the window.
SELECT * FROM ({summary_report}) s
