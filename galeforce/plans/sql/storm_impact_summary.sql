-- after: kept_region_rows

SELECT s.storm_name, s.start_date, s.end_date, CAST(greatest(datediff('day', s.start_date, s.end_date) + 1, 0) AS INT) AS days,
       count(k.dep_date) AS rows, coalesce(sum(coalesce(k.minutes, 0.0)), 0.0) AS total_minutes,
       coalesce(sum(CASE WHEN k.is_weather_related THEN coalesce(k.minutes, 0.0) END), 0.0) AS weather_minutes,
       count(*) FILTER (WHERE k.is_cancelled) AS cancelled_rows
FROM storm_windows s LEFT JOIN kept k ON k.dep_date BETWEEN s.start_date AND s.end_date
GROUP BY s.storm_name, s.start_date, s.end_date
