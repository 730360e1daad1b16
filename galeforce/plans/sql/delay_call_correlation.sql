-- after: call_rows

, rail AS (
    SELECT dep_date AS day, coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS w,
           coalesce(sum(CASE WHEN is_weather_related IS NOT NULL THEN coalesce(minutes, 0.0) END), 0.0) AS t
    FROM kept GROUP BY dep_date
), j AS (SELECT rail.*, CAST(daily.calls AS DOUBLE) AS c FROM rail JOIN daily USING (day))
SELECT count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_pop(w) > 0 AND var_pop(c) > 0 THEN corr(w, c) END AS corr_weather,
       CASE WHEN count(*) >= 3 AND var_pop(t) > 0 AND var_pop(c) > 0 THEN corr(t, c) END AS corr_total
FROM j
