-- Destination versions whose validity periods overlap.
-- DuckDB, over the stored tables as views.
WITH v AS (
  SELECT *, row_number() OVER () AS rid FROM dest_code
)
SELECT a.destination_id, a.effect_date AS first_effect, a.expire_date AS first_expire, a.destination_name AS first_name,
       b.effect_date AS second_effect, b.expire_date AS second_expire, b.destination_name AS second_name
FROM v a JOIN v b ON a.destination_id = b.destination_id
 AND (a.effect_date, coalesce(a.expire_date, 99999999), a.destination_name, a.rid)
   < (b.effect_date, coalesce(b.expire_date, 99999999), b.destination_name, b.rid)
 AND a.effect_date <= coalesce(b.expire_date, 99991231)
 AND b.effect_date <= coalesce(a.expire_date, 99991231)
