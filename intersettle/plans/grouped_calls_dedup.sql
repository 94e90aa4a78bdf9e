-- Distinct pre-summed rows with their copy counts.
-- DuckDB, over the stored tables as views.
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM grouped_calls GROUP BY ALL
