-- after: kept_region_rows
, v AS (
    SELECT financial_year_period, 'origin_departure_date' AS "column", origin_departure_date AS value FROM checked WHERE origin_departure_date IS NOT NULL AND NOT regexp_full_match(origin_departure_date, '\s*') AND NOT coalesce(dep_date IS NOT NULL, false)
    UNION ALL
    SELECT financial_year_period, 'planned_origin_location_code' AS "column", planned_origin_location_code AS value FROM checked WHERE planned_origin_location_code IS NOT NULL AND NOT regexp_full_match(planned_origin_location_code, '\s*') AND NOT coalesce(regexp_full_match(planned_origin_location_code, '[0-9]{5}'), false)
    UNION ALL
    SELECT financial_year_period, 'planned_dest_location_code' AS "column", planned_dest_location_code AS value FROM checked WHERE planned_dest_location_code IS NOT NULL AND NOT regexp_full_match(planned_dest_location_code, '\s*') AND NOT coalesce(regexp_full_match(planned_dest_location_code, '[0-9]{5}'), false)
    UNION ALL
    SELECT financial_year_period, 'start_stanox' AS "column", start_stanox AS value FROM checked WHERE start_stanox IS NOT NULL AND NOT regexp_full_match(start_stanox, '\s*') AND NOT coalesce(regexp_full_match(start_stanox, '[0-9]{5}'), false)
    UNION ALL
    SELECT financial_year_period, 'end_stanox' AS "column", end_stanox AS value FROM checked WHERE end_stanox IS NOT NULL AND NOT regexp_full_match(end_stanox, '\s*') AND NOT coalesce(regexp_full_match(end_stanox, '[0-9]{5}'), false)
    UNION ALL
    SELECT financial_year_period, 'event_type' AS "column", event_type AS value FROM checked WHERE event_type IS NOT NULL AND NOT regexp_full_match(event_type, '\s*') AND NOT coalesce(regexp_full_match(event_type, '[A-Z]'), false)
    UNION ALL
    SELECT financial_year_period, 'incident_reason' AS "column", incident_reason AS value FROM checked WHERE incident_reason IS NOT NULL AND NOT regexp_full_match(incident_reason, '\s*') AND NOT coalesce(regexp_full_match(incident_reason, '[A-Z]{2}'), false)
    UNION ALL
    SELECT financial_year_period, 'incident_start_datetime' AS "column", incident_start_datetime AS value FROM checked WHERE incident_start_datetime IS NOT NULL AND NOT regexp_full_match(incident_start_datetime, '\s*') AND NOT coalesce((regexp_full_match(incident_start_datetime, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND CAST(substr(incident_start_datetime, 13, 2) AS INT) < 24 AND TRY_CAST(printf('%s-%02d-%s %s:%s:00', substr(incident_start_datetime, 8, 4), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(incident_start_datetime, 4, 3))), substr(incident_start_datetime, 1, 2), substr(incident_start_datetime, 13, 2), substr(incident_start_datetime, 16, 2)) AS TIMESTAMP) IS NOT NULL), false)
    UNION ALL
    SELECT financial_year_period, 'event_datetime' AS "column", event_datetime AS value FROM checked WHERE event_datetime IS NOT NULL AND NOT regexp_full_match(event_datetime, '\s*') AND NOT coalesce((regexp_full_match(event_datetime, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND CAST(substr(event_datetime, 13, 2) AS INT) < 24 AND TRY_CAST(printf('%s-%02d-%s %s:%s:00', substr(event_datetime, 8, 4), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(event_datetime, 4, 3))), substr(event_datetime, 1, 2), substr(event_datetime, 13, 2), substr(event_datetime, 16, 2)) AS TIMESTAMP) IS NOT NULL), false)
    UNION ALL
    SELECT financial_year_period, 'pfpi_minutes' AS "column", pfpi_minutes AS value FROM checked WHERE pfpi_minutes IS NOT NULL AND NOT regexp_full_match(pfpi_minutes, '\s*') AND NOT coalesce(regexp_full_match(pfpi_minutes, '([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
    UNION ALL
    SELECT financial_year_period, 'section_code' AS "column", section_code AS value FROM checked WHERE section_code IS NOT NULL AND NOT regexp_full_match(section_code, '\s*') AND NOT coalesce(regexp_full_match(section_code, '[0-9]{5}(:[0-9]{5})?'), false)
)
SELECT financial_year_period, "column", count(*) AS violations, min(value) AS example FROM v GROUP BY ALL
