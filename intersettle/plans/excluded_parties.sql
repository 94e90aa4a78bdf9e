-- Parties excluded from office 1's billing.
-- DuckDB, over the stored tables as views.
SELECT cust_id FROM settle_party WHERE cust_id IS NOT NULL AND starts_with(cust_code, 'PRO')
UNION
SELECT cust_id FROM settle_party WHERE cust_id IS NOT NULL AND cust_location <> 1
