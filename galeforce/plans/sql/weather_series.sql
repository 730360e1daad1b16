-- after: kept_region_rows

, wd AS (
    SELECT dep_date AS d, coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS w FROM kept GROUP BY dep_date
), cal AS (
    SELECT CAST(unnest(generate_series((SELECT min(d) FROM wd), (SELECT max(d) FROM wd), INTERVAL 1 DAY)) AS DATE) AS day
), series AS (
    SELECT cal.day, coalesce(wd.w, 0.0) AS weather_minutes FROM cal LEFT JOIN wd ON wd.d = cal.day
)
