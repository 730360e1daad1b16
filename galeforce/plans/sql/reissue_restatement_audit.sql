WITH ex AS (
    SELECT financial_year_period, loaded_at,
           row_number() OVER (PARTITION BY financial_year_period ORDER BY loaded_at DESC) AS issue
    FROM (SELECT DISTINCT financial_year_period, loaded_at FROM delay_records)
), pairs AS (
    SELECT * FROM ex WHERE issue <= 2
      AND financial_year_period IN (SELECT financial_year_period FROM ex GROUP BY 1 HAVING count(*) >= 2)
), tagged AS (
    SELECT r.*, p.issue,
           CASE WHEN regexp_full_match(r.pfpi_minutes, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.pfpi_minutes AS DOUBLE) END AS m
    FROM delay_records r JOIN pairs p USING (financial_year_period, loaded_at)
), per_record AS (
    SELECT financial_year_period,
           count(*) FILTER (WHERE issue = 1) AS n_latest, count(*) FILTER (WHERE issue = 2) AS n_previous,
           coalesce(sum(m) FILTER (WHERE issue = 1), 0.0) AS m_latest, coalesce(sum(m) FILTER (WHERE issue = 2), 0.0) AS m_previous
    FROM tagged
    GROUP BY financial_year_period, origin_departure_date, trust_train_id_affected, train_service_code,
             planned_origin_location_code, planned_dest_location_code, start_stanox, end_stanox, event_type,
             incident_number, incident_start_datetime, event_datetime, section_code, responsible_manager,
             incident_reason, incident_description
), per_period AS (
    SELECT financial_year_period, sum(n_previous) AS rows_previous, sum(n_latest) AS rows_latest,
           sum(greatest(n_previous - n_latest, 0)) AS rows_dropped, sum(greatest(n_latest - n_previous, 0)) AS rows_added,
           count(*) FILTER (WHERE n_latest = n_previous AND m_latest <> m_previous) AS rows_restated,
           sum(m_latest) - sum(m_previous) AS minutes_change
    FROM per_record GROUP BY financial_year_period
)
SELECT p.financial_year_period,
       (SELECT loaded_at FROM pairs x WHERE x.financial_year_period = p.financial_year_period AND issue = 2) AS previous_loaded_at,
       (SELECT loaded_at FROM pairs x WHERE x.financial_year_period = p.financial_year_period AND issue = 1) AS latest_loaded_at,
       rows_previous, rows_latest, rows_dropped, rows_added, rows_restated, minutes_change
FROM per_period p
