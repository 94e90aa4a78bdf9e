-- Delivered peer statements without repeats, trimmed and typed.
-- DuckDB, over the stored tables as views.
WITH kept AS (SELECT * EXCLUDE (rec_no), min(rec_no) AS rec_no FROM peer_account GROUP BY ALL)
SELECT rec_no, trim(ref_no) AS ref_no, settle_carrier, billing_cycle_id, bureau_id, service_type, destination,
       calls, minutes, amount, currency, TRY_CAST(trim(start_time) AS INTEGER) AS start_time,
       TRY_CAST(trim(end_time) AS INTEGER) AS end_time,
       coalesce(inspect_flag = 1 AND trim(inspector) <> '', false) AS inspected
FROM kept
