-- USD receivable, payable and net per carrier and billing cycle.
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
)
SELECT cust_id, billing_cycle_id,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_flag = 'C'), 0) AS DECIMAL(38,4)) AS receivable,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_flag = 'D'), 0) AS DECIMAL(38,4)) AS payable,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_flag = 'C'), 0)
            - coalesce(sum(amount) FILTER (WHERE pay_flag = 'D'), 0) AS DECIMAL(38,4)) AS net
FROM ledger WHERE currency = 'USD'
GROUP BY cust_id, billing_cycle_id
