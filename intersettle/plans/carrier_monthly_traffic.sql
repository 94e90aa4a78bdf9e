-- Rows, calls, seconds, billed minutes and fees per carrier and month.
-- DuckDB, over the stored tables as views.
SELECT trans_co, settle_month, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(duration) AS BIGINT) AS seconds, CAST(ceil(sum(duration) / 60.0) AS BIGINT) AS billed_minutes,
       CAST(sum(pre_fee) AS BIGINT) AS pre_fee, CAST(sum(fee) AS BIGINT) AS fee
FROM call_detail WHERE trans_co IS NOT NULL GROUP BY trans_co, settle_month
