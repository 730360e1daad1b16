SELECT r.incident_number, r.trust_train_id_affected, r.incident_reason, r.incident_description,
       ir.incident_reason_description, ir.is_weather_related
FROM delay_records r LEFT JOIN incident_reasons ir ON r.incident_reason = ir.incident_reason
