-- Billable traffic per office, cycle and carrier that came in after the cycle's end.
-- DuckDB, over the stored tables as views.
WITH cycle AS (
  SELECT billing_cycle_id, min(cycle_end_date) AS cycle_end
  FROM billing_cycle GROUP BY billing_cycle_id HAVING count(*) = 1
),
calls AS (
  SELECT * EXCLUDE (trans_co),
         string_split(start_date, '-') AS d,
         CASE WHEN direction IN (2, 3) THEN outtrunk_carrier_id ELSE intrunk_carrier_id END AS trans_co,
         db_time IS NULL OR db_time <= cycle_end AS in_time,
         unnest(CASE WHEN route_id IN (1, 3) THEN [1, 3] ELSE [route_id] END) AS bureau_id
  FROM call_detail JOIN cycle ON settle_month = billing_cycle_id
),
day AS (
  SELECT bureau_id, billing_cycle_id, TRY_CAST(d[3] AS INTEGER) AS call_year, TRY_CAST(d[2] AS
         INTEGER) AS call_month, TRY_CAST(d[1] AS INTEGER) AS call_day, caller_country_id,
         caller_province_id, caller_zone, caller_carrier_id, caller_type, callee_type,
         callee_carrier_id, callee_zone, callee_province_id, callee_country_id, trans_co,
         service_type, direction, route_type, switch_id, intrunk_carrier_id, outtrunk_carrier_id,
         route_id, s_destination_id,
         sum(calls) AS calls, sum(duration) AS seconds, ceil(sum(duration) / 60.0) AS minutes,
         sum(calls) FILTER (in_time) AS closed_calls, sum(duration) FILTER (in_time) AS closed_seconds,
         ceil(sum(duration) FILTER (in_time) / 60.0) AS closed_minutes
  FROM calls GROUP BY ALL
),
flags AS (
  SELECT cust_id,
         bool_or(coalesce(starts_with(cust_code, 'PRO'), false)) AS pro,
         bool_or(cust_location = 3) AS hk
  FROM settle_party WHERE cust_id IS NOT NULL GROUP BY cust_id
),
judged AS (
  SELECT day.*, coalesce(hk, false) AS hk, coalesce(pro, false) AS pro,
         coalesce(service_type IN (74, 75), false) AS sms,
         coalesce(trans_co = 649, false) AS international,
         coalesce(trans_co = 1000 AND route_id = 3, false) AS switch_loop
  FROM day LEFT JOIN flags ON trans_co = cust_id
),
totals AS (
  SELECT bureau_id, billing_cycle_id, trans_co,
         CAST(coalesce(sum(closed_calls), 0) AS BIGINT) AS closed_calls,
         CAST(coalesce(sum(closed_seconds), 0) AS BIGINT) AS closed_seconds,
         CAST(coalesce(sum(closed_minutes), 0) AS BIGINT) AS closed_minutes,
         CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(seconds) AS BIGINT) AS seconds,
         CAST(sum(minutes) AS BIGINT) AS minutes
  FROM judged
  WHERE NOT sms AND NOT pro
    AND (bureau_id NOT IN (1, 3) OR NOT switch_loop)
    AND (bureau_id <> 1 OR (NOT hk AND NOT international))
    AND (bureau_id <> 3 OR hk)
  GROUP BY ALL
)
SELECT *, minutes - closed_minutes AS extra_minutes
FROM totals
WHERE (calls, seconds, minutes) <> (closed_calls, closed_seconds, closed_minutes)
