-- Ledger amounts that reach no detail line, with the first missing link.
-- DuckDB, over the stored tables as views.
SELECT a.account_item_id, a.amount, a.currency,
       CASE WHEN i.acct_item_id IS NULL THEN 'no_item'
            WHEN t.acct_item_type_id IS NULL THEN 'no_item_type'
            WHEN g.gen_id IS NULL THEN 'no_header'
            WHEN NOT EXISTS (SELECT 1 FROM settle_party p WHERE p.cust_id = g.cust_id) THEN 'no_party'
            WHEN NOT EXISTS (SELECT 1 FROM billing_cycle c WHERE c.billing_cycle_id = i.billing_cycle_id) THEN 'no_cycle'
            WHEN NOT EXISTS (SELECT 1 FROM account_type atype WHERE atype.account_type_id =
                   CASE t.account_type_id WHEN 59 THEN 47 WHEN 60 THEN 48 WHEN 61 THEN 49
                                          WHEN 70 THEN 68 WHEN 71 THEN 69 ELSE t.account_type_id END) THEN 'no_account_type'
       END AS reason
FROM item_amount a
LEFT JOIN acct_item i ON i.acct_item_id = a.account_item_id
LEFT JOIN acct_item_type t ON t.acct_item_type_id = i.acct_item_type_id
LEFT JOIN gen_item g ON g.gen_id = i.gen_id AND g.bureau_id = i.bureau_id
WHERE i.acct_item_id IS NULL OR t.acct_item_type_id IS NULL OR g.gen_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM settle_party p WHERE p.cust_id = g.cust_id)
   OR NOT EXISTS (SELECT 1 FROM billing_cycle c WHERE c.billing_cycle_id = i.billing_cycle_id)
   OR NOT EXISTS (SELECT 1 FROM account_type atype WHERE atype.account_type_id =
        CASE t.account_type_id WHEN 59 THEN 47 WHEN 60 THEN 48 WHEN 61 THEN 49
                               WHEN 70 THEN 68 WHEN 71 THEN 69 ELSE t.account_type_id END)
