-- after: kept_region_rows

, e AS (
    SELECT financial_year_period, loaded_at, count(*) AS rows, count(*) FILTER (WHERE in_region) AS region_rows,
           count(*) FILTER (WHERE problem IS NOT NULL) AS malformed_rows,
           coalesce(sum(CASE WHEN minutes_plain THEN CAST(pfpi_minutes AS DOUBLE) END), 0.0) AS minutes
    FROM classified GROUP BY financial_year_period, loaded_at
)
SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY financial_year_period) AS latest_issue FROM e
