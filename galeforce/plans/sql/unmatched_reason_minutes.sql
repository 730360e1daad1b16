-- after: clean_rows
SELECT INCIDENT_REASON AS incident_reason, count(*) AS rows, sum(coalesce(PFPI_MINUTES, 0.0)) AS minutes,
       coalesce(INCIDENT_REASON IN (SELECT incident_reason FROM incident_reasons), false) AS in_lookup
FROM clean WHERE IS_WEATHER_RELATED IS NULL GROUP BY INCIDENT_REASON
