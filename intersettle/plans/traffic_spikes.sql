-- Days with ten times the usual seconds of a carrier to a country, one hour at least.
-- DuckDB, over the stored tables as views.
WITH calls AS (
  SELECT trans_co, callee_country_id, CAST(try_strptime(orig_start_time, '%Y%m%d%H%M%S') AS DATE) AS call_date, duration
  FROM (SELECT DISTINCT * FROM call_detail)
),
daily AS (
  SELECT trans_co, callee_country_id, call_date, CAST(sum(duration) AS BIGINT) AS seconds
  FROM calls WHERE call_date IS NOT NULL AND trans_co IS NOT NULL GROUP BY ALL
),
judged AS (
  SELECT d.*, CAST(coalesce((
           SELECT sum(b.seconds) FROM daily b
           WHERE b.trans_co = d.trans_co AND b.callee_country_id IS NOT DISTINCT FROM d.callee_country_id
             AND b.call_date BETWEEN d.call_date - 28 AND d.call_date - 1), 0) AS BIGINT) AS before
  FROM daily d
)
SELECT trans_co, callee_country_id, call_date, seconds, before / 28 AS usual_seconds
FROM judged
WHERE call_date >= (SELECT min(call_date) FROM calls) + 28 AND seconds >= 3600 AND seconds * 28 > 10 * before
