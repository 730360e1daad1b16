-- after: kept_region_rows

SELECT s_num AS stanox, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes,
       coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_rows
FROM kept GROUP BY s_num
