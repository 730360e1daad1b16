-- after: kept_region_rows

, daym AS (SELECT dep_date AS d, sum(coalesce(minutes, 0.0)) AS v FROM kept GROUP BY dep_date),
st AS (SELECT * FROM storm_windows WHERE end_date >= start_date),
sd AS (SELECT storm_name, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d FROM st),
bd AS (SELECT storm_name, CAST(unnest(generate_series(start_date - 28, start_date - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM st),
a AS (SELECT sd.storm_name, avg(coalesce(daym.v, 0.0)) AS storm_daily_mean FROM sd LEFT JOIN daym ON daym.d = sd.d GROUP BY sd.storm_name),
b AS (SELECT bd.storm_name, avg(coalesce(daym.v, 0.0)) AS baseline_daily_mean FROM bd LEFT JOIN daym ON daym.d = bd.d GROUP BY bd.storm_name)
SELECT a.storm_name, storm_daily_mean, baseline_daily_mean,
       CASE WHEN baseline_daily_mean <> 0 THEN storm_daily_mean / baseline_daily_mean END AS ratio
FROM a JOIN b USING (storm_name)
