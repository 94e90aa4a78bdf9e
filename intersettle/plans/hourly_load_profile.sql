-- Traffic per switch and hour of day.
-- DuckDB, over the stored tables as views.
SELECT switch_id, start_hh, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(duration) AS BIGINT) AS seconds,
       CAST(sum(duration) AS DOUBLE) / count(duration) AS mean_duration
FROM call_detail GROUP BY switch_id, start_hh
