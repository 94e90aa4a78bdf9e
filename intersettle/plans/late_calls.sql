-- Calls settled after their call month, per settlement and call month.
-- DuckDB, over the stored tables as views.
SELECT settle_month, call_month, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(duration) AS BIGINT) AS seconds
FROM (SELECT settle_month, duration, CAST(CAST(strftime(try_strptime(start_date, '%d-%m-%Y'), '%Y%m%d') AS INTEGER) // 100 AS INTEGER) AS call_month FROM call_detail)
WHERE call_month IS NOT NULL AND call_month < settle_month // 1000
GROUP BY settle_month, call_month
