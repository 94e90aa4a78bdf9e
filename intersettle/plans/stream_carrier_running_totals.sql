-- Rows, calls and seconds per settled carrier and month.
-- DuckDB, over the stored tables as views.
SELECT trans_co, settle_month, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(duration) AS BIGINT) AS seconds
FROM call_detail WHERE trans_co IS NOT NULL GROUP BY trans_co, settle_month
