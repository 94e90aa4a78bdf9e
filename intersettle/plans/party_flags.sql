-- Billing flags per settlement party.
-- DuckDB, over the stored tables as views.
SELECT cust_id,
       bool_or(coalesce(starts_with(cust_code, 'PRO'), false)) AS pro,
       bool_or(cust_location = 3) AS hk,
       bool_or(cust_location = 1) AS local,
       bool_or(cust_location <> 1) AS elsewhere,
       CAST(count(*) AS BIGINT) AS row_count
FROM settle_party WHERE cust_id IS NOT NULL GROUP BY cust_id
