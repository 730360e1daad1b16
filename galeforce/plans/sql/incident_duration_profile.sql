-- after: kept_region_rows
, t AS (
    SELECT incident_number, minutes,
        CASE WHEN regexp_full_match(incident_start_datetime, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND CAST(substr(incident_start_datetime, 13, 2) AS INT) < 24 THEN
            TRY_CAST(printf('%s-%02d-%s %s:%s:00', substr(incident_start_datetime, 8, 4),
                list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(incident_start_datetime, 4, 3))),
                substr(incident_start_datetime, 1, 2), substr(incident_start_datetime, 13, 2), substr(incident_start_datetime, 16, 2)) AS TIMESTAMP) END AS s,
        CASE WHEN regexp_full_match(event_datetime, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND CAST(substr(event_datetime, 13, 2) AS INT) < 24 THEN
            TRY_CAST(printf('%s-%02d-%s %s:%s:00', substr(event_datetime, 8, 4),
                list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(event_datetime, 4, 3))),
                substr(event_datetime, 1, 2), substr(event_datetime, 13, 2), substr(event_datetime, 16, 2)) AS TIMESTAMP) END AS e
    FROM kept WHERE incident_number IS NOT NULL
)
SELECT incident_number, min(s) AS incident_start, max(e) AS last_event,
       epoch(max(e)) / 3600.0 - epoch(min(s)) / 3600.0 AS hours, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes
FROM t GROUP BY incident_number
