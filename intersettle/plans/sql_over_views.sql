-- Traffic per settlement month and service type, with known carriers and destinations.
-- DuckDB, over the stored tables as views.
SELECT c.settle_month, c.service_type, CAST(count(*) AS BIGINT) AS call_rows, CAST(sum(c.duration) AS BIGINT) AS duration_sum,
       CAST(count(*) FILTER (WHERE c.trans_co IN (SELECT cust_id FROM settle_party WHERE cust_id IS NOT NULL)) AS BIGINT) AS known_carrier_rows,
       CAST(count(*) FILTER (WHERE c.s_destination_id IN (SELECT destination_id FROM dest_code)) AS BIGINT) AS known_destination_rows
FROM call_detail c GROUP BY c.settle_month, c.service_type
