-- Calls with their settled carrier's name and their destination's valid name.
-- DuckDB, over the stored tables as views.
WITH versions AS (
  SELECT destination_id, destination_name, country_id, effect_date, expire_date FROM dest_code
),
calls AS (
  SELECT file_id, start_date, start_hh, trans_co, s_destination_id, service_type, duration,
         CAST(strftime(try_strptime(start_date, '%d-%m-%Y'), '%Y%m%d') AS INTEGER) AS call_date
  FROM call_detail
),
pairs AS (SELECT DISTINCT s_destination_id AS destination_id, call_date FROM calls WHERE s_destination_id IS NOT NULL),
named AS (SELECT p.destination_id, p.call_date,
         arg_min(v.destination_name, (-v.effect_date, v.destination_name)) AS destination_name,
         arg_min(v.country_id, (-v.effect_date, v.destination_name)) AS country_id,
         max(v.effect_date) AS effect_date
  FROM pairs p LEFT JOIN versions v
    ON v.destination_id = p.destination_id AND v.effect_date <= p.call_date
   AND (v.expire_date IS NULL OR p.call_date <= v.expire_date)
  GROUP BY p.destination_id, p.call_date),
names AS (SELECT cust_id, min(cust_name) AS carrier_name FROM settle_party WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT c.file_id, c.start_date, c.start_hh, c.trans_co, m.carrier_name, c.s_destination_id,
       n.destination_name, c.service_type, c.duration
FROM calls c
LEFT JOIN names m ON m.cust_id = c.trans_co
LEFT JOIN named n ON n.destination_id = c.s_destination_id AND n.call_date = c.call_date
