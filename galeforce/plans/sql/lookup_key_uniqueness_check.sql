WITH keys AS (
    SELECT 'station_codes' AS lookup, stanox_no AS key, full_name AS name FROM station_codes
    UNION ALL
    SELECT 'incident_reasons', incident_reason, incident_reason_description FROM incident_reasons
)
SELECT lookup, key, CAST(count(*) AS INT) AS copies, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM keys GROUP BY lookup, key HAVING count(*) > 1
