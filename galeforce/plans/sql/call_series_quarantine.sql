-- after: call_rows
SELECT 'current' AS source, date, contract_name, value, CASE WHEN pdate IS NULL THEN 'date' ELSE 'value' END AS problem
FROM cur
WHERE item_number = 'A01' AND contract_name IN ('Pendale (HUC)', 'Pendale', 'Pendale 111AF1')
  AND (pdate IS NULL OR (value IS NOT NULL AND pvalue IS NULL))
UNION ALL
SELECT 'legacy', date, contract_name, measure_5_3, CASE WHEN pdate IS NULL THEN 'date' ELSE 'value' END
FROM leg WHERE pdate IS NULL OR (measure_5_3 IS NOT NULL AND pvalue IS NULL)
