-- Rows per settlement month after appending the call store twice.
-- DuckDB, over the stored tables as views.
SELECT settle_month, CAST(2 * count(*) AS BIGINT) AS row_count FROM call_detail GROUP BY settle_month
