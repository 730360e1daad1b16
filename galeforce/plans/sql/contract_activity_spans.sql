-- after: call_rows

SELECT contract_name, min(pdate) AS first_date, max(pdate) AS last_date, CAST(count(DISTINCT pdate) AS INT) AS days, count(*) AS rows
FROM cur WHERE item_number = 'A01' AND pdate IS NOT NULL GROUP BY contract_name
