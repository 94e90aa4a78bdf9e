-- SDR lines of every statement: gold francs over 3.061, rounded half up to 9 places.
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
)
SELECT bureau_id, gen_id, ref_no, cust_name, acct_item_type_id, name, cycle_begin_date, cycle_end_date, amount, currency, pay_flag, start_date, end_date, sort_id, acct_name, acct_date FROM sdr
