-- Least-squares line of late percentage on rentals over rented summary rows, with r squared.
WITH s AS (SELECT times_rented::DOUBLE AS x, percentage_returned_late::DOUBLE AS y
           FROM ({summary_report}) s0 WHERE times_rented > 0)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END
         AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) * covar_samp(x, y) / (var_samp(x) * var_samp(y)) END AS r2
FROM s
