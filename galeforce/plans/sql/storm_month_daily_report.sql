-- after: clean_rows
, days AS (
    SELECT ORIGIN_DEPARTURE_DATE AS d,
           coalesce(sum(CASE WHEN NOT IS_WEATHER_RELATED THEN coalesce(PFPI_MINUTES, 0.0) END), 0.0) AS non_weather_minutes,
           coalesce(sum(CASE WHEN IS_WEATHER_RELATED THEN coalesce(PFPI_MINUTES, 0.0) END), 0.0) AS weather_minutes
    FROM clean WHERE year(ORIGIN_DEPARTURE_DATE) = 2026 AND month(ORIGIN_DEPARTURE_DATE) = 1
    GROUP BY ORIGIN_DEPARTURE_DATE
)
SELECT CAST(day(d) AS INT) AS day, non_weather_minutes, weather_minutes, non_weather_minutes + weather_minutes AS total_minutes,
       (SELECT list_sort(list(DISTINCT storm_name)) FROM storm_windows s WHERE d BETWEEN s.start_date AND s.end_date) AS storms
FROM days
