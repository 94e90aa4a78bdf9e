-- Partner-declared calls and minutes against our traffic.
-- DuckDB, over the stored tables as views.
WITH ours AS (
  SELECT trans_co AS carrier, CAST(settle_month AS BIGINT) AS billing_cycle_id, route_id AS bureau_id, service_type,
         CAST(sum(calls) AS BIGINT) AS our_calls, CAST(sum(duration) AS BIGINT) AS our_seconds
  FROM call_detail WHERE trans_co IS NOT NULL GROUP BY ALL
),
theirs AS (
  SELECT settle_carrier AS carrier, billing_cycle_id, bureau_id, service_type,
         CAST(sum(calls) AS BIGINT) AS peer_calls, CAST(sum(minutes) AS DECIMAL(38,2)) AS peer_minutes
  FROM peer_account GROUP BY ALL
)
SELECT coalesce(o.carrier, t.carrier) AS carrier, coalesce(o.billing_cycle_id, t.billing_cycle_id) AS billing_cycle_id,
       coalesce(o.bureau_id, t.bureau_id) AS bureau_id, coalesce(o.service_type, t.service_type) AS service_type,
       o.our_calls, o.our_seconds, t.peer_calls, t.peer_minutes,
       t.peer_calls - o.our_calls AS calls_diff,
       CAST(t.peer_minutes AS DOUBLE) - o.our_seconds / 60.0 AS minutes_diff
FROM ours o FULL OUTER JOIN theirs t
  ON o.carrier = t.carrier AND o.billing_cycle_id = t.billing_cycle_id
 AND o.bureau_id = t.bureau_id AND o.service_type = t.service_type
