-- The destination version valid on each call day.
-- DuckDB, over the stored tables as views.
WITH versions AS (
  SELECT destination_id, destination_name, country_id, effect_date, expire_date FROM dest_code
),
pairs AS (
  SELECT DISTINCT s_destination_id AS destination_id, CAST(strftime(try_strptime(start_date, '%d-%m-%Y'), '%Y%m%d') AS INTEGER) AS call_date
  FROM call_detail WHERE s_destination_id IS NOT NULL
)
SELECT p.destination_id, p.call_date,
         arg_min(v.destination_name, (-v.effect_date, v.destination_name)) AS destination_name,
         arg_min(v.country_id, (-v.effect_date, v.destination_name)) AS country_id,
         max(v.effect_date) AS effect_date
  FROM pairs p LEFT JOIN versions v
    ON v.destination_id = p.destination_id AND v.effect_date <= p.call_date
   AND (v.expire_date IS NULL OR p.call_date <= v.expire_date)
  GROUP BY p.destination_id, p.call_date
