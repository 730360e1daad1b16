-- after: clean_rows
SELECT year(ORIGIN_DEPARTURE_DATE) || '-' || month(ORIGIN_DEPARTURE_DATE) AS label,
       CAST(year(ORIGIN_DEPARTURE_DATE) AS INT) AS year, CAST(month(ORIGIN_DEPARTURE_DATE) AS INT) AS month,
       coalesce(sum(CASE WHEN NOT IS_WEATHER_RELATED THEN coalesce(PFPI_MINUTES, 0.0) END), 0.0) AS non_weather_minutes,
       coalesce(sum(CASE WHEN IS_WEATHER_RELATED THEN coalesce(PFPI_MINUTES, 0.0) END), 0.0) AS weather_minutes
FROM clean GROUP BY ALL
