-- after: weather_series
, wdays AS (
    SELECT day, weather_minutes, avg(weather_minutes) OVER () AS mean FROM series
), hot AS (SELECT * FROM wdays WHERE weather_minutes > 3 * mean)
