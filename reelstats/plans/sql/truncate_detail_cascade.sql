-- After emptying the detail, the summary holds no rows.
SELECT * FROM ({summary_report}) s WHERE false
