-- Distinct calls of the call store.
-- DuckDB, over the stored tables as views.
SELECT DISTINCT * FROM call_detail
