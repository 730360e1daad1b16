-- after: call_rows

, rail AS (
    SELECT dep_date AS day, coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes,
           coalesce(sum(CASE WHEN NOT is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS non_weather_minutes
    FROM kept GROUP BY dep_date
), j AS (
    SELECT coalesce(rail.day, daily_all.day) AS day, coalesce(weather_minutes, 0.0) AS weather_minutes,
           coalesce(non_weather_minutes, 0.0) AS non_weather_minutes, calls
    FROM rail FULL OUTER JOIN daily_all ON rail.day = daily_all.day
)
SELECT j.*, EXISTS (SELECT 1 FROM storm_windows s WHERE j.day BETWEEN s.start_date AND s.end_date) AS storm_day FROM j
