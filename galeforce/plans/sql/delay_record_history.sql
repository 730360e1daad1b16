WITH issues AS (
    SELECT *, row_number() OVER w AS issue, lead(loaded_at) OVER w AS next_at
    FROM (SELECT DISTINCT financial_year_period, loaded_at FROM delay_records)
    WINDOW w AS (PARTITION BY financial_year_period ORDER BY loaded_at)
), copies AS (
    SELECT r, loaded_at, row_number() OVER (PARTITION BY r, loaded_at) AS copy
    FROM (SELECT loaded_at, {'financial_year_period': financial_year_period, 'origin_departure_date': origin_departure_date,
        'trust_train_id_affected': trust_train_id_affected, 'train_service_code': train_service_code,
        'planned_origin_location_code': planned_origin_location_code, 'planned_dest_location_code': planned_dest_location_code,
        'start_stanox': start_stanox, 'end_stanox': end_stanox, 'event_type': event_type, 'incident_number': incident_number,
        'incident_start_datetime': incident_start_datetime, 'event_datetime': event_datetime, 'section_code': section_code,
        'responsible_manager': responsible_manager, 'incident_reason': incident_reason,
        'incident_description': incident_description, 'pfpi_minutes': pfpi_minutes} AS r
    FROM delay_records)
), held AS (
    SELECT r, copy, c.loaded_at, issue, next_at
    FROM copies c JOIN issues i ON r.financial_year_period = i.financial_year_period AND c.loaded_at = i.loaded_at
), starts AS (
    SELECT * FROM held h WHERE NOT EXISTS (
        SELECT 1 FROM held p WHERE p.r IS NOT DISTINCT FROM h.r AND p.copy = h.copy AND p.issue = h.issue - 1)
), ends AS (
    SELECT * FROM held h WHERE NOT EXISTS (
        SELECT 1 FROM held p WHERE p.r IS NOT DISTINCT FROM h.r AND p.copy = h.copy AND p.issue = h.issue + 1)
)
SELECT unnest(s.r), CAST(s.copy AS INT) AS copy, s.loaded_at AS valid_from, arg_min({'at': e.next_at}, e.issue).at AS valid_to
FROM starts s JOIN ends e ON s.r IS NOT DISTINCT FROM e.r AND s.copy = e.copy AND e.issue >= s.issue
GROUP BY s.r, s.copy, s.loaded_at
