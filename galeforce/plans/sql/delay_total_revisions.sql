-- after: kept_region_rows

, landings AS (
    SELECT DISTINCT loaded_at AS landing FROM delay_records
), issues AS (
    SELECT landing, financial_year_period, max(loaded_at) AS issue
    FROM landings JOIN delay_records ON loaded_at <= landing GROUP BY landing, financial_year_period
), known AS (
    SELECT i.landing, year(dep_date) AS year, month(dep_date) AS month, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes,
           coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes
    FROM issues i JOIN kept k ON k.financial_year_period = i.financial_year_period AND k.loaded_at = i.issue GROUP BY ALL
)
SELECT k.*, k.minutes / nullif(f.minutes, 0) AS share_of_final
FROM known k LEFT JOIN known f ON f.landing = (SELECT max(landing) FROM landings) AND f.year = k.year AND f.month = k.month
