-- after: kept_region_rows

, timed AS (
    SELECT row_number() OVER () AS id, year(dep_date) AS year, month(dep_date) AS month, coalesce(minutes, 0.0) AS minutes,
           coalesce(is_weather_related, false) AS weather,
           [x FOR x IN [s_num, e_num] IF x BETWEEN 84208 AND 85739] AS stations,
           CASE WHEN regexp_full_match(event_datetime, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND CAST(substr(event_datetime, 13, 2) AS INT) < 24 THEN
               TRY_CAST(printf('%s-%02d-%s %s:%s:00', substr(event_datetime, 8, 4),
                   list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(event_datetime, 4, 3))),
                   substr(event_datetime, 1, 2), substr(event_datetime, 13, 2), substr(event_datetime, 16, 2)) AS TIMESTAMP) END AS moment
    FROM kept
), places AS (
    SELECT id, weather, moment, unnest(stations) AS station FROM timed
), knock_on AS (
    SELECT DISTINCT o.id FROM places o JOIN places w ON o.station = w.station AND w.moment BETWEEN o.moment - INTERVAL 12 HOUR AND o.moment
    WHERE w.weather AND NOT o.weather
)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month,
       sum(CASE WHEN weather THEN minutes ELSE 0.0 END) AS weather_minutes,
       sum(CASE WHEN k.id IS NOT NULL THEN minutes ELSE 0.0 END) AS knock_on_minutes,
       sum(CASE WHEN NOT weather AND k.id IS NULL THEN minutes ELSE 0.0 END) AS other_minutes,
       count(k.id) AS knock_on_rows
FROM timed LEFT JOIN knock_on k USING (id) GROUP BY ALL
