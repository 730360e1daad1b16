SELECT r.incident_number, r.trust_train_id_affected,
       r.planned_origin_location_code, so.full_name AS planned_origin_location_name,
       r.planned_dest_location_code, sd.full_name AS planned_dest_location_name,
       r.start_stanox, ss.full_name AS delay_start_station,
       r.end_stanox, se.full_name AS delay_end_station
FROM delay_records r
LEFT JOIN station_codes so ON r.planned_origin_location_code = so.stanox_no
LEFT JOIN station_codes sd ON r.planned_dest_location_code = sd.stanox_no
LEFT JOIN station_codes ss ON r.start_stanox = ss.stanox_no
LEFT JOIN station_codes se ON r.end_stanox = se.stanox_no
