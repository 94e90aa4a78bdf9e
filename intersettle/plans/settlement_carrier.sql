-- Settled carrier per direction and trunk pair, under both rules.
-- DuckDB, over the stored tables as views.
SELECT direction, intrunk_carrier_id, outtrunk_carrier_id,
       CAST(CASE WHEN direction IN (2, 3) THEN outtrunk_carrier_id ELSE intrunk_carrier_id END AS INTEGER) AS close_trans_co,
       CAST(CASE WHEN direction IN (1, 4) THEN intrunk_carrier_id
                 WHEN direction IN (2, 3) THEN outtrunk_carrier_id ELSE -1 END AS INTEGER) AS detail_trans_co
FROM (SELECT DISTINCT direction, intrunk_carrier_id, outtrunk_carrier_id FROM call_detail)
