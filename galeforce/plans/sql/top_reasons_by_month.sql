-- after: kept_region_rows

, per AS (
    SELECT CAST(year(dep_date) AS INT) AS year, CAST(month(dep_date) AS INT) AS month, incident_reason,
           sum(coalesce(minutes, 0.0)) AS minutes, count(*) AS rows
    FROM kept WHERE incident_reason IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY minutes DESC, incident_reason) AS INT) AS rank FROM per
)
SELECT year, month, rank, incident_reason, minutes, rows FROM ranked WHERE rank <= 5
