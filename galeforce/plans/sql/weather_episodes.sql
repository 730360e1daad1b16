-- after: weather_day_rows
, isl AS (SELECT *, day - CAST(row_number() OVER (ORDER BY day) AS INT) AS island FROM hot)
SELECT min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days, sum(weather_minutes) AS weather_minutes,
       coalesce((SELECT list_sort(list(DISTINCT s.storm_name)) FROM storm_windows s
                 WHERE s.end_date >= s.start_date AND s.start_date <= max(isl.day) AND s.end_date >= min(isl.day)), []) AS storms
FROM isl GROUP BY island
