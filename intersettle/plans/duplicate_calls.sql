-- Files holding the same call more than once.
-- DuckDB, over the stored tables as views.
WITH copies AS (SELECT *, count(*) AS n FROM call_detail GROUP BY ALL)
SELECT file_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM copies GROUP BY file_id HAVING sum(n) > count(*)
