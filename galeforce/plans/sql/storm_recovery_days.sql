-- after: kept_region_rows
, daym AS (SELECT dep_date AS d, sum(coalesce(minutes, 0.0)) AS v FROM kept GROUP BY dep_date),
cal AS (
    SELECT CAST(unnest(generate_series((SELECT min(d) FROM daym), (SELECT max(d) FROM daym), INTERVAL 1 DAY)) AS DATE) AS day
),
series AS (SELECT cal.day, coalesce(daym.v, 0.0) AS v FROM cal LEFT JOIN daym ON daym.d = cal.day),
st AS (SELECT * FROM storm_windows WHERE end_date >= start_date),
bd AS (SELECT storm_name, CAST(unnest(generate_series(start_date - 28, start_date - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM st),
b AS (SELECT bd.storm_name, avg(coalesce(daym.v, 0.0)) AS baseline FROM bd LEFT JOIN daym ON daym.d = bd.d GROUP BY bd.storm_name),
rec AS (
    SELECT st.storm_name, min(series.day) AS recovery_day
    FROM st JOIN b USING (storm_name) JOIN series ON series.day > st.end_date AND series.v <= b.baseline
    GROUP BY st.storm_name
)
SELECT st.storm_name, st.end_date, b.baseline AS baseline_daily_mean, rec.recovery_day,
       CAST(datediff('day', st.end_date, rec.recovery_day) AS INT) AS days_to_recover
FROM st JOIN b USING (storm_name) LEFT JOIN rec USING (storm_name)
