-- after: weather_series
SELECT day, weather_minutes, sum(weather_minutes) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day
FROM series
