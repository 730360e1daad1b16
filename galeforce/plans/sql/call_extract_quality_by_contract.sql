-- after: call_rows

SELECT contract_name, count(*) AS rows, count(*) FILTER (WHERE pdate IS NULL) AS bad_dates,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]+')) AS bad_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, item_number, contract_name, day, value, region_code FROM call_counts x
                                         WHERE x.contract_name = cur.contract_name)) AS repeated_rows
FROM cur GROUP BY contract_name
