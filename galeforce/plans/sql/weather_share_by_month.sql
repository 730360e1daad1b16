-- after: kept_region_rows

, m AS (
    SELECT CAST(year(dep_date) AS INT) AS year, CAST(month(dep_date) AS INT) AS month,
           coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes,
           coalesce(sum(CASE WHEN NOT is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS non_weather_minutes,
           coalesce(sum(CASE WHEN is_weather_related IS NULL THEN coalesce(minutes, 0.0) END), 0.0) AS unflagged_minutes
    FROM kept GROUP BY ALL
)
SELECT *, CASE WHEN weather_minutes + non_weather_minutes <> 0 THEN weather_minutes / (weather_minutes + non_weather_minutes) END AS weather_share
FROM m
