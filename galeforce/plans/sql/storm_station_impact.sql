-- after: kept_region_rows
SELECT s.storm_name, k.start_stanox, count(*) AS rows, sum(coalesce(k.minutes, 0.0)) AS minutes,
       coalesce(sum(CASE WHEN k.is_weather_related THEN coalesce(k.minutes, 0.0) END), 0.0) AS weather_minutes
FROM kept k JOIN storm_windows s ON k.dep_date BETWEEN s.start_date AND s.end_date
WHERE k.start_stanox IS NOT NULL
GROUP BY s.storm_name, k.start_stanox
