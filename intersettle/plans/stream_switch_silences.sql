-- Stretches of more than six hours without a call of a switch.
-- DuckDB, over the stored tables as views.
WITH times AS (
  SELECT DISTINCT switch_id, try_strptime(orig_start_time, '%Y%m%d%H%M%S') AS t FROM call_detail
),
gaps AS (
  SELECT switch_id, lag(t) OVER (PARTITION BY switch_id ORDER BY t) AS silent_from, t AS silent_until
  FROM times WHERE t IS NOT NULL
)
SELECT switch_id, silent_from, silent_until, date_diff('second', silent_from, silent_until) AS seconds
FROM gaps WHERE silent_until - silent_from > INTERVAL 6 HOUR
