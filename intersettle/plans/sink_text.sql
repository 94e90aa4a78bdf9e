-- The peer statements as delivered.
-- DuckDB, over the stored tables as views.
SELECT * FROM peer_account
