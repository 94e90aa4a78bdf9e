-- Most frequent terms by number of documents containing them.
-- DuckDB, over the stored tables as views.
WITH numbered AS (
  SELECT row_number() OVER () AS doc_row, text FROM documents
),
doc_terms AS (
  SELECT DISTINCT doc_row, lower(raw_term) AS term
  FROM (SELECT doc_row, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS raw_term FROM numbered)
),
counts AS (SELECT term, count(*) AS doc_count FROM doc_terms GROUP BY term),
ranked AS (SELECT term, doc_count, row_number() OVER (ORDER BY doc_count DESC, term) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, term, CAST(doc_count AS BIGINT) AS doc_count,
       CAST((SELECT coalesce(sum(doc_count), 0) FROM ranked WHERE rank > 10) AS BIGINT) AS other_doc_count
FROM ranked WHERE rank <= 10
