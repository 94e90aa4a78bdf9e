-- Billable bureau-1 day summary of the detail job.
-- DuckDB, over the stored tables as views.
WITH flags AS (
  SELECT cust_id,
         bool_or(coalesce(starts_with(cust_code, 'PRO'), false)) OR bool_or(cust_location <> 1) AS excluded,
         bool_or(cust_location = 1) AS local
  FROM settle_party WHERE cust_id IS NOT NULL GROUP BY cust_id
),
calls AS (
  SELECT string_split(start_date, '-')[3] AS call_year,
         string_split(start_date, '-')[2] AS call_month,
         string_split(start_date, '-')[1] AS call_day,
         start_hh AS call_hour,
         caller_country_id, caller_province_id, caller_zone, caller_carrier_id, caller_type, callee_type, callee_carrier_id, callee_zone, callee_province_id, callee_country_id,
         c.trans_co, service_type, direction, route_type, switch_id,
         intrunk_carrier_id, outtrunk_carrier_id, route_id,
         substring(CAST(settle_month AS VARCHAR), 1, 6) AS receive_day,
         s_destination_id AS destination_id,
         calls, duration, pre_fee, fee,
         service_type IN (74, 75) AS sms,
         coalesce(f.excluded, false) OR coalesce(c.trans_co = 649, false)
           OR coalesce(c.trans_co = 1000 AND route_id = 3, false) AS internal,
         coalesce(f.local, false) AS local
  FROM call_detail c LEFT JOIN flags f ON c.trans_co = f.cust_id
)
SELECT call_year, call_month, call_day, caller_country_id, caller_province_id, caller_zone, caller_carrier_id, caller_type, callee_type, callee_carrier_id, callee_zone, callee_province_id, callee_country_id, trans_co, service_type, direction, route_type, switch_id, CAST(sum(calls) AS BIGINT) AS counts, CAST(sum(duration) AS BIGINT) AS seconds, CAST(ceil(sum(duration) / 60.0) AS BIGINT) AS bill_minute, CAST(ceil(sum(duration) / 60.0) AS BIGINT) AS settle_min, intrunk_carrier_id, outtrunk_carrier_id, CAST(1 AS INTEGER) AS route_id, CAST(sum(pre_fee) AS BIGINT) AS pre_fee, CAST(sum(fee) AS BIGINT) AS fee, receive_day, destination_id
FROM calls
WHERE trans_co IS NOT NULL AND NOT sms AND NOT internal
GROUP BY call_year, call_month, call_day, caller_country_id, caller_province_id, caller_zone, caller_carrier_id, caller_type, callee_type, callee_carrier_id, callee_zone, callee_province_id, callee_country_id, trans_co, service_type, direction, route_type, switch_id, intrunk_carrier_id, outtrunk_carrier_id, route_id, receive_day, destination_id
