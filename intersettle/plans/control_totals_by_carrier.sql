-- Control totals of the call store per direction and in-trunk carrier.
-- DuckDB, over the stored tables as views.
SELECT direction, intrunk_carrier_id, CAST(sum(duration) AS BIGINT) AS duration_sum,
       CAST(count(duration) AS BIGINT) AS duration_count
FROM call_detail GROUP BY direction, intrunk_carrier_id
