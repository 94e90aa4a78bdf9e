-- Rows of the call store failing each data-quality check.
-- DuckDB, over the stored tables as views.
WITH calls AS (
  SELECT c.*, CAST(strftime(try_strptime(start_date, '%d-%m-%Y'), '%Y%m%d') AS INTEGER) AS day,
         c.trans_co IN (SELECT cust_id FROM settle_party WHERE cust_id IS NOT NULL) AS known_party,
         c.s_destination_id IN (SELECT destination_id FROM dest_code) AS known_dest
  FROM call_detail c
),
checks AS (
  SELECT 'bad_start_date' AS "check", count(*) FILTER (WHERE day IS NULL) AS n FROM calls
  UNION ALL SELECT 'bad_hour', count(*) FILTER (WHERE start_hh IS NULL OR start_hh NOT BETWEEN 0 AND 23) FROM calls
  UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE duration < 0) FROM calls
  UNION ALL SELECT 'unknown_direction', count(*) FILTER (WHERE direction IS NULL OR direction NOT BETWEEN 1 AND 4) FROM calls
  UNION ALL SELECT 'null_trans_co', count(*) FILTER (WHERE trans_co IS NULL) FROM calls
  UNION ALL SELECT 'unknown_carrier', count(*) FILTER (WHERE trans_co IS NOT NULL AND trans_co <> -1 AND NOT coalesce(known_party, false)) FROM calls
  UNION ALL SELECT 'null_destination', count(*) FILTER (WHERE s_destination_id IS NULL) FROM calls
  UNION ALL SELECT 'unknown_destination', count(*) FILTER (WHERE s_destination_id IS NOT NULL AND NOT coalesce(known_dest, false)) FROM calls
  UNION ALL SELECT 'settled_early', count(*) FILTER (WHERE settle_month // 1000 < day // 100) FROM calls
  UNION ALL SELECT 'repeated_row', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT *, count(*) AS n FROM call_detail GROUP BY ALL))
)
SELECT "check", CAST(n AS BIGINT) AS failing_rows FROM checks
