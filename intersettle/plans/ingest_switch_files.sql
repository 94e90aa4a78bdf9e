-- Stored calls after loading every switch line: parsed fields and settled carrier.
-- DuckDB, over the stored tables as views.
WITH split AS (
  SELECT file_name, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM switch_lines
),
checked AS (
  SELECT *, len(f) = 42 AS count_ok,
         (coalesce(regexp_full_match(f[2], '-?[0-9]+'), false) AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[3], '-?[0-9]+'), false) AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[4], '-?[0-9]+'), false) AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[5], '-?[0-9]+'), false) AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[6], '-?[0-9]+'), false) AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[8], '-?[0-9]+'), false) AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[9], '-?[0-9]+'), false) AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[10], '-?[0-9]+'), false) AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[11], '-?[0-9]+'), false) AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[12], '-?[0-9]+'), false) AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[13], '-?[0-9]+'), false) AND TRY_CAST(f[13] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[14], '-?[0-9]+'), false) AND TRY_CAST(f[14] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[17], '-?[0-9]+'), false) AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[18], '-?[0-9]+'), false) AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[19], '-?[0-9]+'), false) AND TRY_CAST(f[19] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[20], '-?[0-9]+'), false) AND TRY_CAST(f[20] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[21], '-?[0-9]+'), false) AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[22], '-?[0-9]+'), false) AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[23], '-?[0-9]+'), false) AND TRY_CAST(f[23] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[24], '-?[0-9]+'), false) AND TRY_CAST(f[24] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[25], '-?[0-9]+'), false) AND TRY_CAST(f[25] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[27], '-?[0-9]+'), false) AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[28], '-?[0-9]+'), false) AND TRY_CAST(f[28] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[29], '-?[0-9]+'), false) AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[30], '-?[0-9]+'), false) AND TRY_CAST(f[30] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[31], '-?[0-9]+'), false) AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[32], '-?[0-9]+'), false) AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[33], '-?[0-9]+'), false) AND TRY_CAST(f[33] AS BIGINT) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[39], '-?[0-9]+'), false) AND TRY_CAST(f[39] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[40], '-?[0-9]+'), false) AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL)
         AND (coalesce(regexp_full_match(f[41], '-?[0-9]+'), false) AND TRY_CAST(f[41] AS INTEGER) IS NOT NULL) AS numbers_ok
  FROM split
),
parsed AS (
  SELECT file_name,
       f[1] AS caller_num,
       TRY_CAST(f[2] AS INTEGER) AS caller_zone,
       TRY_CAST(f[3] AS INTEGER) AS caller_province_id,
       TRY_CAST(f[4] AS INTEGER) AS caller_country_id,
       TRY_CAST(f[5] AS INTEGER) AS caller_type,
       TRY_CAST(f[6] AS INTEGER) AS caller_carrier_id,
       f[7] AS callee_num,
       TRY_CAST(f[8] AS INTEGER) AS callee_zone,
       TRY_CAST(f[9] AS INTEGER) AS callee_province_id,
       TRY_CAST(f[10] AS INTEGER) AS callee_country_id,
       TRY_CAST(f[11] AS INTEGER) AS callee_type,
       TRY_CAST(f[12] AS INTEGER) AS callee_carrier_id,
       TRY_CAST(f[13] AS INTEGER) AS outtrunk_carrier_id,
       TRY_CAST(f[14] AS INTEGER) AS intrunk_carrier_id,
       f[15] AS out_trunk,
       f[16] AS in_trunk,
       TRY_CAST(f[17] AS INTEGER) AS call_year,
       TRY_CAST(f[18] AS INTEGER) AS call_month,
       TRY_CAST(f[19] AS INTEGER) AS call_day,
       TRY_CAST(f[20] AS INTEGER) AS call_hour,
       TRY_CAST(f[21] AS INTEGER) AS call_min,
       TRY_CAST(f[22] AS INTEGER) AS duration,
       TRY_CAST(f[23] AS INTEGER) AS service_type,
       TRY_CAST(f[24] AS INTEGER) AS route_type,
       TRY_CAST(f[25] AS INTEGER) AS switch_id,
       f[26] AS file_id,
       TRY_CAST(f[27] AS INTEGER) AS direction,
       TRY_CAST(f[28] AS INTEGER) AS route_id,
       TRY_CAST(f[29] AS INTEGER) AS pre_fee,
       TRY_CAST(f[30] AS INTEGER) AS fee,
       TRY_CAST(f[31] AS INTEGER) AS calls,
       TRY_CAST(f[32] AS INTEGER) AS destination_id,
       TRY_CAST(f[33] AS BIGINT) AS batchid,
       f[34] AS third_num,
       f[35] AS rec_type,
       f[36] AS bearer_service,
       f[37] AS trans_param,
       f[38] AS sell_dest_id,
       TRY_CAST(f[39] AS INTEGER) AS breau_destination_id,
       TRY_CAST(f[40] AS INTEGER) AS ca_dest_id,
       TRY_CAST(f[41] AS INTEGER) AS settle_month,
       f[42] AS orig_start_time
  FROM checked WHERE count_ok AND numbers_ok
)
SELECT *, CAST(CASE WHEN direction IN (1, 4) THEN intrunk_carrier_id
                    WHEN direction IN (2, 3) THEN outtrunk_carrier_id ELSE -1 END AS INTEGER) AS trans_co
FROM parsed
