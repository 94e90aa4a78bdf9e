-- Settled carriers missing from the party table, with their traffic.
-- DuckDB, over the stored tables as views.
SELECT trans_co, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(duration) AS BIGINT) AS seconds,
       min(settle_month) AS first_month, max(settle_month) AS last_month
FROM call_detail
WHERE trans_co IS NOT NULL AND trans_co <> -1
  AND trans_co NOT IN (SELECT cust_id FROM settle_party WHERE cust_id IS NOT NULL)
GROUP BY trans_co
