-- after: kept_region_rows
SELECT
    k.train_service_code AS TRAIN_SERVICE_CODE,
    k.dep_date AS ORIGIN_DEPARTURE_DATE,
    so.full_name AS PLANNED_ORIGIN_LOCATION_NAME,
    sd.full_name AS PLANNED_DEST_LOCATION_NAME,
    ss.full_name AS DELAY_START_STATION,
    se.full_name AS DELAY_END_STATION,
    k.minutes AS PFPI_MINUTES,
    k.is_cancelled AS IS_CANCELLED,
    k.incident_reason AS INCIDENT_REASON,
    k.incident_description AS INCIDENT_DESCRIPTION,
    k.is_weather_related AS IS_WEATHER_RELATED,
    CASE WHEN k.event_type IS NULL OR regexp_full_match(k.event_type, '\s*') THEN NULL ELSE k.event_type END AS EVENT_TYPE
FROM kept k
LEFT JOIN station_codes so ON k.planned_origin_location_code = so.stanox_no
LEFT JOIN station_codes sd ON k.planned_dest_location_code = sd.stanox_no
LEFT JOIN station_codes ss ON k.start_stanox = ss.stanox_no
LEFT JOIN station_codes se ON k.end_stanox = se.stanox_no
