-- Detail line counts and totals per statement, currency and side.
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
)
SELECT bureau_id, ref_no, currency, pay_flag, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(amount) AS DECIMAL(38,9)) AS total
FROM detail GROUP BY bureau_id, ref_no, currency, pay_flag
