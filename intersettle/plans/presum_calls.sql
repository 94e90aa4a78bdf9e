-- Stored calls summed by hour and traffic keys.
-- DuckDB, over the stored tables as views.
SELECT TRY_CAST(string_split(start_date, '-')[3] AS INTEGER) AS call_year,
         TRY_CAST(string_split(start_date, '-')[2] AS INTEGER) AS call_month,
         TRY_CAST(string_split(start_date, '-')[1] AS INTEGER) AS call_day, start_hh AS call_hour,
         caller_country_id, caller_province_id, caller_zone, caller_carrier_id, CAST(caller_type AS
         VARCHAR) AS caller_type, CAST(callee_type AS VARCHAR) AS callee_type, callee_carrier_id,
         callee_zone, callee_province_id, callee_country_id, service_type, direction AS dir,
         route_type, switch_id, intrunk_carrier_id, outtrunk_carrier_id, CAST(route_id AS BIGINT) AS
         route_id, CAST(s_destination_id AS BIGINT) AS destination_id, settle_month, CAST(sum(calls)
         AS BIGINT) AS counts, CAST(sum(duration) AS BIGINT) AS seconds, CAST(sum(pre_fee) AS
         BIGINT) AS pre_fee, CAST(sum(fee) AS BIGINT) AS fee
FROM call_detail
GROUP BY ALL
