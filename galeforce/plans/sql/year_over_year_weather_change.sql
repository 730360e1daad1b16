-- after: kept_region_rows

, m AS (
    SELECT CAST(year(dep_date) AS INT) AS year, CAST(month(dep_date) AS INT) AS month,
           coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes
    FROM kept GROUP BY ALL
)
SELECT a.year, a.month, a.weather_minutes, b.weather_minutes AS last_year_minutes, a.weather_minutes - b.weather_minutes AS difference
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
