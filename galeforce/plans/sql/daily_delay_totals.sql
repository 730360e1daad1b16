-- after: clean_rows
SELECT ORIGIN_DEPARTURE_DATE, IS_WEATHER_RELATED, sum(coalesce(PFPI_MINUTES, 0.0)) AS TOTAL_DELAY_MINUTES
FROM clean GROUP BY ORIGIN_DEPARTURE_DATE, IS_WEATHER_RELATED
