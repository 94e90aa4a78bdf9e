-- Parties listed more than once, with their offices and codes.
-- DuckDB, over the stored tables as views.
SELECT cust_id, CAST(count(*) AS BIGINT) AS row_count,
       list_sort(list(DISTINCT cust_location)) AS locations,
       coalesce(list_sort(list(DISTINCT cust_code) FILTER (WHERE cust_code IS NOT NULL)), CAST([] AS VARCHAR[])) AS codes,
       count(DISTINCT cust_location) > 1 OR count(DISTINCT cust_code) > 1 AS conflict
FROM settle_party WHERE cust_id IS NOT NULL
GROUP BY cust_id HAVING count(*) >= 2
