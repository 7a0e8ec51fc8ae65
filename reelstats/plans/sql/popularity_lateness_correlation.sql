-- Pearson correlations over rented summary rows; NULL for fewer than two rows or a constant column.
WITH s AS (SELECT times_rented::DOUBLE AS x, times_returned_late::DOUBLE AS yc,
                  percentage_returned_late::DOUBLE AS yp
           FROM ({summary_report}) s0 WHERE times_rented > 0)
SELECT count(*)::BIGINT AS summary_rows,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(yc) > 0
            THEN covar_samp(x, yc) / (stddev_samp(x) * stddev_samp(yc)) END AS corr_late_count,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(yp) > 0
            THEN covar_samp(x, yp) / (stddev_samp(x) * stddev_samp(yp)) END AS corr_late_pct
FROM s
