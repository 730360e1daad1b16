-- after: call_rows

, s AS (
    SELECT day, calls,
           count(calls) OVER w AS n, avg(calls) OVER w AS baseline_mean, stddev_samp(calls) OVER w AS baseline_sd
    FROM daily
    WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT day AS "DATE", calls, baseline_mean, baseline_sd FROM s WHERE n >= 14 AND calls > baseline_mean + 3 * baseline_sd
