-- Stored calls without a null number, null text turned into empty text.
-- DuckDB, over the stored tables as views.
SELECT coalesce(caller_num, '') AS caller_num, caller_zone, caller_province_id, caller_country_id, caller_type, caller_carrier_id, coalesce(callee_num, '') AS callee_num, callee_zone, callee_province_id, callee_country_id, callee_type, callee_carrier_id, outtrunk_carrier_id, intrunk_carrier_id, coalesce(out_trunk, '') AS out_trunk, coalesce(in_trunk, '') AS in_trunk, coalesce(start_date, '') AS start_date, start_hh, start_miss, duration, service_type, coalesce(route_type, '') AS route_type, switch_id, file_id, coalesce(third_num, '') AS third_num, trunk_flag, coalesce(bearer_service, '') AS bearer_service, coalesce(trans_param, '') AS trans_param, destination_id, ca_dest_id, sell_dest_id, db_time, s_destination_id, route_id, pre_fee, fee, calls, batchid, coalesce(rec_type, '') AS rec_type, coalesce(process_time, '') AS process_time, settle_month, coalesce(orig_start_time, '') AS orig_start_time, trans_co, direction
FROM call_detail
WHERE caller_zone IS NOT NULL AND caller_province_id IS NOT NULL AND caller_country_id IS NOT NULL AND caller_type IS NOT NULL AND caller_carrier_id IS NOT NULL AND callee_zone IS NOT NULL AND callee_province_id IS NOT NULL AND callee_country_id IS NOT NULL AND callee_type IS NOT NULL AND callee_carrier_id IS NOT NULL AND outtrunk_carrier_id IS NOT NULL AND intrunk_carrier_id IS NOT NULL AND start_hh IS NOT NULL AND start_miss IS NOT NULL AND duration IS NOT NULL AND service_type IS NOT NULL AND switch_id IS NOT NULL AND file_id IS NOT NULL AND trunk_flag IS NOT NULL AND destination_id IS NOT NULL AND ca_dest_id IS NOT NULL AND sell_dest_id IS NOT NULL AND db_time IS NOT NULL AND s_destination_id IS NOT NULL AND route_id IS NOT NULL AND pre_fee IS NOT NULL AND fee IS NOT NULL AND calls IS NOT NULL AND batchid IS NOT NULL AND settle_month IS NOT NULL AND trans_co IS NOT NULL AND direction IS NOT NULL
