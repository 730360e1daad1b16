-- after: kept_region_rows
, per AS (
    SELECT incident_reason, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes FROM kept WHERE is_weather_related GROUP BY incident_reason
), d AS (SELECT incident_reason, min(incident_reason_description) AS incident_reason_description FROM incident_reasons GROUP BY incident_reason)
SELECT per.incident_reason, d.incident_reason_description, rows, minutes,
       CASE WHEN sum(minutes) OVER () <> 0 THEN minutes / sum(minutes) OVER () END AS share_of_weather_minutes
FROM per LEFT JOIN d ON d.incident_reason = per.incident_reason
