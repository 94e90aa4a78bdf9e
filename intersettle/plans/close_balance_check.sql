-- Base day seconds against billable, non-billable and dropped seconds.
-- Office 1, cycle 202604000; DuckDB, over the stored tables as views.
WITH valid_cycle AS (
  SELECT billing_cycle_id FROM billing_cycle
  WHERE billing_cycle_id = 202604000
  GROUP BY billing_cycle_id HAVING count(*) = 1
),
scoped AS (
  SELECT *, dir AS direction,
         CASE WHEN dir IN (2, 3) THEN outtrunk_carrier_id ELSE intrunk_carrier_id END AS trans_co
  FROM grouped_calls
  WHERE settle_month = 202604000 AND route_id IN (1, 3)
    AND settle_month IN (SELECT billing_cycle_id FROM valid_cycle)
),
base AS (
  SELECT
    CAST(call_year AS INTEGER) AS call_year,
    CAST(call_month AS INTEGER) AS call_month,
    CAST(call_day AS INTEGER) AS call_day,
    CAST(caller_country_id AS INTEGER) AS caller_country_id,
    CAST(caller_province_id AS INTEGER) AS caller_province_id,
    CAST(caller_zone AS INTEGER) AS caller_zone,
    CAST(caller_carrier_id AS INTEGER) AS caller_carrier_id,
    CAST(caller_type AS VARCHAR) AS caller_type,
    CAST(callee_type AS VARCHAR) AS callee_type,
    CAST(callee_carrier_id AS INTEGER) AS callee_carrier_id,
    CAST(callee_zone AS INTEGER) AS callee_zone,
    CAST(callee_province_id AS INTEGER) AS callee_province_id,
    CAST(callee_country_id AS INTEGER) AS callee_country_id,
    CAST(trans_co AS INTEGER) AS trans_co,
    CAST(service_type AS INTEGER) AS service_type,
    CAST(direction AS INTEGER) AS direction,
    CAST(route_type AS VARCHAR) AS route_type,
    CAST(switch_id AS INTEGER) AS switch_id,
    CAST(sum(counts) AS BIGINT) AS counts,
    CAST(sum(seconds) AS BIGINT) AS seconds,
    CAST(ceil(sum(seconds) / 60.0) AS BIGINT) AS bill_minute,
    CAST(ceil(sum(seconds) / 60.0) AS BIGINT) AS settle_min,
    CAST(intrunk_carrier_id AS INTEGER) AS intrunk_carrier_id,
    CAST(outtrunk_carrier_id AS INTEGER) AS outtrunk_carrier_id,
    CAST(route_id AS BIGINT) AS route_id,
    CAST(sum(pre_fee) AS BIGINT) AS pre_fee,
    CAST(sum(fee) AS BIGINT) AS fee,
    CAST(202604 AS INTEGER) AS receive_day,
    CAST(destination_id AS BIGINT) AS destination_id
  FROM scoped
  GROUP BY call_year, call_month, call_day, caller_country_id, caller_province_id, caller_zone, caller_carrier_id, caller_type, callee_type, callee_carrier_id, callee_zone, callee_province_id, callee_country_id, trans_co, service_type, direction, route_type, switch_id, intrunk_carrier_id, outtrunk_carrier_id, route_id, destination_id
),
flags AS (
  SELECT cust_id,
         bool_or(coalesce(starts_with(cust_code, 'PRO'), false)) AS pro,
         bool_or(cust_location = 3) AS hk
  FROM settle_party WHERE cust_id IS NOT NULL GROUP BY cust_id
),
classified AS (
  SELECT b.*,
         coalesce(f.hk, false) AS hk,
         b.service_type IN (74, 75) AS sms,
         coalesce(f.pro, false) OR coalesce(b.trans_co = 649, false)
           OR coalesce(b.trans_co = 1000 AND b.route_id = 3, false) AS other_reason
  FROM base b LEFT JOIN flags f ON b.trans_co = f.cust_id
)
SELECT CAST(coalesce(sum(seconds), 0) AS BIGINT) AS base_seconds,
       CAST(coalesce(sum(seconds) FILTER (WHERE NOT hk AND NOT sms AND NOT other_reason), 0) AS BIGINT) AS bill_seconds,
       CAST(coalesce(sum(seconds) FILTER (WHERE NOT hk AND (sms OR other_reason)), 0) AS BIGINT) AS nobill_seconds,
       CAST(coalesce(sum(seconds) FILTER (WHERE hk), 0) AS BIGINT) AS dropped_seconds,
       coalesce(sum(seconds), 0) = coalesce(sum(seconds) FILTER (WHERE NOT hk AND NOT sms AND NOT other_reason), 0)
         + coalesce(sum(seconds) FILTER (WHERE NOT hk AND (sms OR other_reason)), 0)
         + coalesce(sum(seconds) FILTER (WHERE hk), 0) AS balanced
FROM classified
