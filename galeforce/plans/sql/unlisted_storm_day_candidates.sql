-- after: weather_day_rows
SELECT day, weather_minutes, weather_minutes / mean AS ratio_to_mean FROM hot
WHERE NOT EXISTS (SELECT 1 FROM storm_windows s WHERE hot.day BETWEEN s.start_date AND s.end_date)
