-- Stored calls in the internal call form.
-- DuckDB, over the stored tables as views.
SELECT TRY_CAST(string_split(start_date, '-')[3] AS INTEGER) AS call_year,
       TRY_CAST(string_split(start_date, '-')[2] AS INTEGER) AS call_month,
       TRY_CAST(string_split(start_date, '-')[1] AS INTEGER) AS call_day,
       start_hh AS call_hour, caller_country_id, caller_province_id, caller_zone, caller_carrier_id, caller_type, callee_type, callee_carrier_id, callee_zone, callee_province_id, callee_country_id,
       trans_co, service_type, direction, route_type, switch_id, intrunk_carrier_id,
       outtrunk_carrier_id, route_id, s_destination_id AS destination_id, settle_month,
       calls, duration, pre_fee, fee, file_id
FROM call_detail
