-- after: call_rows

SELECT contract_name, CAST(date_trunc('month', pdate) AS DATE) AS month_start, coalesce(sum(TRY_CAST(value AS BIGINT)), 0) AS calls,
       CAST(count(DISTINCT pdate) AS INT) AS days
FROM cur WHERE item_number = 'A01' AND pdate IS NOT NULL AND (value IS NULL OR regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
GROUP BY ALL
