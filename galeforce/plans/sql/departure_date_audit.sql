-- after: kept_region_rows

SELECT origin_departure_date AS raw_date, any_value(dep_date) AS parsed_date, any_value(dep_date) IS NOT NULL AS valid, count(*) AS rows
FROM checked WHERE origin_departure_date IS NOT NULL GROUP BY origin_departure_date
