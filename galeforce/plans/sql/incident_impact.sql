-- after: kept_region_rows

SELECT incident_number, count(*) AS rows, count(DISTINCT trust_train_id_affected) AS trains, sum(coalesce(minutes, 0.0)) AS minutes,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_rows, min(dep_date) AS first_departure, max(dep_date) AS last_departure
FROM kept GROUP BY incident_number
