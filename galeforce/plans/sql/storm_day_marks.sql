WITH days AS (
    SELECT storm_name, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM storm_windows WHERE end_date >= start_date
)
SELECT day, list_sort(list(DISTINCT storm_name)) AS storms FROM days GROUP BY day
