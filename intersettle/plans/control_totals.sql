-- Control totals of the call store.
-- DuckDB, over the stored tables as views.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(sum(duration) AS BIGINT) AS duration_sum,
       CAST(count(duration) AS BIGINT) AS duration_count
FROM call_detail
