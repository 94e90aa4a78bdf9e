-- Declared amounts against the ledger per carrier, cycle, office and currency.
-- DuckDB, over the stored tables as views. Amounts are counted in parts of 1/30610000 SDR, which keeps sums whole.
WITH peers AS (SELECT DISTINCT * EXCLUDE (rec_no) FROM peer_account),
entries AS (
  SELECT CAST(settle_carrier AS BIGINT) AS carrier, CAST(billing_cycle_id AS BIGINT) AS billing_cycle_id, bureau_id,
         upper(trim(currency)) AS c, amount, 'declared' AS side
  FROM peers
  UNION ALL
  SELECT g.cust_id, i.billing_cycle_id, i.bureau_id, upper(trim(a.currency)), a.amount, t.pay_flag
  FROM item_amount a
  JOIN acct_item i ON i.acct_item_id = a.account_item_id
  JOIN acct_item_type t ON t.acct_item_type_id = i.acct_item_type_id
  JOIN gen_item g ON g.gen_id = i.gen_id AND g.bureau_id = i.bureau_id
),
parts AS (
  SELECT carrier, billing_cycle_id, bureau_id, CASE WHEN c = 'GF' THEN 'SDR' ELSE c END AS currency, side,
         CAST(amount * 10000 AS HUGEINT) * CASE WHEN c = 'GF' THEN 1000 ELSE 3061 END AS part
  FROM entries
),
sums AS (
  SELECT carrier, billing_cycle_id, bureau_id, currency,
         bool_or(side = 'declared') AS has_peer, bool_or(side <> 'declared') AS has_ledger,
         coalesce(sum(part) FILTER (side = 'declared'), 0) AS d,
         coalesce(sum(part) FILTER (side = 'C'), 0) AS r, coalesce(sum(part) FILTER (side = 'D'), 0) AS p
  FROM parts GROUP BY ALL
),
-- Half up at nine decimals: a part is 1/30610000, a billionth 0.03061 of it.
rounded AS (
  SELECT *, sign(d) * ((abs(d) * 200000 + 3061) // 6122) AS dn, sign(r) * ((abs(r) * 200000 + 3061) // 6122) AS rn,
         sign(p) * ((abs(p) * 200000 + 3061) // 6122) AS pn
  FROM sums
)
SELECT carrier, billing_cycle_id, bureau_id, currency,
       CASE WHEN has_peer THEN CAST(dn AS DECIMAL(38,0)) * 0.000000001 END AS declared,
       CASE WHEN has_ledger THEN CAST(rn AS DECIMAL(38,0)) * 0.000000001 END AS receivable,
       CASE WHEN has_ledger THEN CAST(pn AS DECIMAL(38,0)) * 0.000000001 END AS payable,
       CASE WHEN has_peer AND has_ledger THEN CAST(dn - rn AS DECIMAL(38,0)) * 0.000000001 END AS receivable_diff,
       CASE WHEN has_peer AND has_ledger THEN CAST(dn - pn AS DECIMAL(38,0)) * 0.000000001 END AS payable_diff
FROM rounded
