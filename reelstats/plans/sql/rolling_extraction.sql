-- The scheduled reload as of 2005-08-22 stores the summary of 2005-05-24 .. 2005-08-22.
SELECT * FROM ({summary_report@2005-05-24@2005-08-22}) s
