-- Rows and seconds per call hour and settled carrier.
-- DuckDB, over the stored tables as views.
SELECT date_trunc('hour', t) AS window_start, trans_co, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(duration) AS BIGINT) AS seconds
FROM (SELECT try_strptime(orig_start_time, '%Y%m%d%H%M%S') AS t, trans_co, duration FROM call_detail)
WHERE t IS NOT NULL AND trans_co IS NOT NULL
GROUP BY ALL
