-- Day, month and year text of every distinct call date.
-- DuckDB, over the stored tables as views.
SELECT start_date,
       string_split(start_date, '-')[1] AS call_day,
       string_split(start_date, '-')[2] AS call_month,
       string_split(start_date, '-')[3] AS call_year
FROM (SELECT DISTINCT start_date FROM call_detail)
