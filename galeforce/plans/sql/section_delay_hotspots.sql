-- after: kept_region_rows

, s AS (
    SELECT section_code, count(*) AS rows, count(DISTINCT incident_number) AS incidents, sum(coalesce(minutes, 0.0)) AS minutes,
           coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes
    FROM kept GROUP BY section_code
)
SELECT *, CASE WHEN minutes <> 0 THEN weather_minutes / minutes END AS weather_share FROM s
