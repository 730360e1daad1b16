-- after: call_rows
SELECT * FROM leg_series
