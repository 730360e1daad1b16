-- after: kept_region_rows

SELECT planned_origin_location_code, planned_dest_location_code, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes,
       coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes,
       count(DISTINCT train_service_code) AS services
FROM kept GROUP BY ALL
