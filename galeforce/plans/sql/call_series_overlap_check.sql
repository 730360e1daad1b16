-- after: call_rows

, l AS (SELECT "DATE", sum(CAST("VALUE" AS BIGINT)) AS legacy_calls FROM leg_series GROUP BY "DATE"),
c2 AS (SELECT "DATE", sum(CAST("VALUE" AS BIGINT)) AS current_calls FROM cur_series GROUP BY "DATE")
SELECT "DATE", legacy_calls, current_calls, current_calls - legacy_calls AS difference FROM l JOIN c2 USING ("DATE")
