-- after: kept_region_rows
, per AS (
    SELECT start_stanox, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes,
           coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes
    FROM kept WHERE start_stanox IS NOT NULL GROUP BY start_stanox
), names AS (SELECT stanox_no, min(full_name) AS station_name FROM station_codes GROUP BY stanox_no)
SELECT start_stanox, station_name, rows, minutes, weather_minutes,
       CASE WHEN minutes <> 0 THEN weather_minutes / minutes END AS weather_share
FROM per LEFT JOIN names ON names.stanox_no = per.start_stanox
