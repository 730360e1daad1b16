SELECT financial_year_period, origin_departure_date, trust_train_id_affected, train_service_code, planned_origin_location_code, planned_dest_location_code, start_stanox, end_stanox, event_type, incident_number, incident_start_datetime, event_datetime, section_code, responsible_manager, incident_reason, incident_description, pfpi_minutes, loaded_at, CAST(count(*) AS INT) AS copies FROM delay_records GROUP BY ALL HAVING count(*) >= 2
