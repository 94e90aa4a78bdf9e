-- The most simultaneous calls per carrier, side and day, counted at every start of a call.
-- DuckDB, over the stored tables as views.
WITH calls AS (
  SELECT try_strptime(orig_start_time, '%Y%m%d%H%M%S') AS t, duration, intrunk_carrier_id, outtrunk_carrier_id
  FROM (SELECT DISTINCT * FROM call_detail)
  WHERE duration >= 1 AND coalesce(service_type NOT IN (74, 75), true)
),
held AS (
  SELECT intrunk_carrier_id AS carrier_id, 'in' AS side, t, t + to_seconds(duration) AS e FROM calls WHERE t IS NOT NULL
  UNION ALL
  SELECT outtrunk_carrier_id, 'out', t, t + to_seconds(duration) FROM calls WHERE t IS NOT NULL
),
moments AS (
  SELECT DISTINCT carrier_id, side, greatest(t, d) AS m
  FROM (SELECT *, unnest(generate_series(date_trunc('day', t), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d FROM held)
),
active AS (
  SELECT m.carrier_id, m.side, m.m, count(*) AS n
  FROM moments m JOIN held h ON h.carrier_id = m.carrier_id AND h.side = m.side AND h.t <= m.m AND h.e > m.m
  GROUP BY ALL
)
SELECT carrier_id, side, CAST(m AS DATE) AS day, max(n) AS peak_calls, min_by(m, (-n, m)) AS peak_from
FROM active GROUP BY ALL
