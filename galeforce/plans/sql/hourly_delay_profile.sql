-- after: kept_region_rows

, h AS (
    SELECT *, CASE WHEN regexp_full_match(event_datetime, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND CAST(substr(event_datetime, 13, 2) AS INT) < 24 THEN
        hour(TRY_CAST(printf('%s-%02d-%s %s:%s:00', substr(event_datetime, 8, 4),
            list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(event_datetime, 4, 3))),
            substr(event_datetime, 1, 2), substr(event_datetime, 13, 2), substr(event_datetime, 16, 2)) AS TIMESTAMP)) END AS hr
    FROM kept
)
SELECT CAST(hr AS INT) AS hour, is_weather_related, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes FROM h GROUP BY ALL
