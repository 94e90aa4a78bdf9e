-- The lines of office 1's statement with the smallest header id.
-- DuckDB, over the stored tables as views.
WITH ledger AS (
  SELECT g.bureau_id, g.gen_id, rtrim(g.ref_no) AS ref_no, g.cust_id, g.start_date, g.end_date, g.acct_date,
         i.acct_item_type_id, i.billing_cycle_id, i.comments,
         t.name, t.pay_flag, t.account_type_id,
         a.amount, a.currency
  FROM item_amount a
  JOIN acct_item i ON i.acct_item_id = a.account_item_id
  JOIN acct_item_type t ON t.acct_item_type_id = i.acct_item_type_id
  JOIN gen_item g ON g.gen_id = i.gen_id AND g.bureau_id = i.bureau_id
),
detail_named AS (
  SELECT l.*, p.cust_name, c.cycle_begin_date, c.cycle_end_date,
         CASE WHEN coalesce(contains(l.name, '调整'), false) THEN l.comments ELSE atype.acct_type END AS acct_name
  FROM ledger l
  JOIN settle_party p ON p.cust_id = l.cust_id
  JOIN billing_cycle c ON c.billing_cycle_id = l.billing_cycle_id
  JOIN account_type atype ON atype.account_type_id =
       CASE l.account_type_id WHEN 59 THEN 47 WHEN 60 THEN 48 WHEN 61 THEN 49
                              WHEN 70 THEN 68 WHEN 71 THEN 69 ELSE l.account_type_id END
),
detail AS (
  SELECT bureau_id, gen_id, ref_no, cust_name, acct_item_type_id, name, cycle_begin_date, cycle_end_date,
         CAST(amount AS DECIMAL(36,9)) AS amount, currency, pay_flag, start_date, end_date,
         CASE WHEN acct_name = 'TELEPHONE' THEN 1 WHEN acct_name = 'TELX' THEN 2
              WHEN acct_name = 'TELEGRAM' THEN 3 WHEN acct_name = 'COMMITMENT ADJUST' THEN 5
              WHEN acct_name IS NOT DISTINCT FROM comments THEN 6 ELSE 4 END AS sort_id,
         acct_name, acct_date
  FROM detail_named
),
gf AS (
  SELECT l.bureau_id, l.ref_no, l.pay_flag, l.acct_item_type_id,
         CAST(sum(l.amount) * 10000 AS HUGEINT) AS units,
         min(p.cust_name) AS cust_name, min(l.acct_date) AS acct_date
  FROM ledger l JOIN settle_party p ON p.cust_id = l.cust_id
  WHERE l.currency = 'GF'
  GROUP BY l.bureau_id, l.ref_no, l.pay_flag, l.acct_item_type_id
),
sdr AS (
  SELECT bureau_id, CAST(NULL AS BIGINT) AS gen_id, ref_no, cust_name, acct_item_type_id,
         '-1' AS name, 1 AS cycle_begin_date, 2 AS cycle_end_date,
         CAST(CAST(sign(units) * ((2 * abs(units) * 100000000 + 3061) // 6122) AS DECIMAL(38,0))
              * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(36,9)) AS amount,
         'SDR' AS currency, pay_flag, CAST(NULL AS INTEGER) AS start_date, CAST(NULL AS INTEGER) AS end_date,
         8 AS sort_id, CAST(NULL AS VARCHAR) AS acct_name, acct_date
  FROM gf
),
base AS (
  SELECT *, 'detail' AS line_type FROM detail
  UNION ALL
  SELECT *, 'sdr' AS line_type FROM sdr
),
classed AS (
  SELECT *, CASE WHEN currency IS NULL THEN NULL WHEN currency = 'USD' THEN 'usd' ELSE 'other' END AS cls
  FROM base
),
sides AS (
  SELECT bureau_id, ref_no, cls,
         coalesce(bool_or(pay_flag = 'C'), false) AS has_c,
         coalesce(bool_or(pay_flag = 'D'), false) AS has_d
  FROM classed WHERE cls IS NOT NULL GROUP BY bureau_id, ref_no, cls
),
mirror AS (
  SELECT l.bureau_id, l.gen_id, l.ref_no, l.cust_name, l.acct_item_type_id, l.name,
         l.cycle_begin_date, l.cycle_end_date, CAST(NULL AS DECIMAL(36,9)) AS amount, l.currency,
         CASE WHEN l.pay_flag = 'C' THEN 'D' ELSE 'C' END AS pay_flag,
         l.start_date, l.end_date, l.sort_id, l.acct_name, l.acct_date, 'mirror' AS line_type
  FROM classed l JOIN sides s ON l.bureau_id = s.bureau_id AND l.ref_no = s.ref_no AND l.cls = s.cls
  WHERE (l.pay_flag = 'C' AND s.has_c AND NOT s.has_d) OR (l.pay_flag = 'D' AND s.has_d AND NOT s.has_c)
),
everything AS (
  SELECT * FROM base UNION ALL SELECT * FROM mirror
),
chosen AS (
  SELECT rtrim(ref_no) AS ref_no FROM gen_item WHERE bureau_id = 1 ORDER BY gen_id LIMIT 1
)
SELECT gen_id, ref_no, cust_name, acct_item_type_id, name, cycle_begin_date, cycle_end_date, amount, currency, pay_flag, start_date, end_date, sort_id, acct_name, acct_date FROM everything
WHERE bureau_id = 1 AND ref_no = (SELECT ref_no FROM chosen)
