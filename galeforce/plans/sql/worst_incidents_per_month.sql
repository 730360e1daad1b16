-- after: kept_region_rows

, per AS (
    SELECT CAST(year(dep_date) AS INT) AS year, CAST(month(dep_date) AS INT) AS month, incident_number, sum(coalesce(minutes, 0.0)) AS minutes
    FROM kept WHERE incident_number IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY minutes DESC, incident_number) AS INT) AS rank FROM per
)
SELECT year, month, rank, incident_number, minutes FROM ranked WHERE rank <= 10
