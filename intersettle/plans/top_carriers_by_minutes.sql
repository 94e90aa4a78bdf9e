-- The ten carriers with most seconds in each settlement month.
-- DuckDB, over the stored tables as views.
SELECT settle_month, CAST(rank AS INTEGER) AS rank, trans_co, seconds FROM (
  SELECT settle_month, trans_co, seconds,
         row_number() OVER (PARTITION BY settle_month ORDER BY seconds DESC NULLS LAST, trans_co) AS rank
  FROM (SELECT settle_month, trans_co, CAST(sum(duration) AS BIGINT) AS seconds
        FROM call_detail WHERE trans_co IS NOT NULL AND trans_co <> -1 GROUP BY settle_month, trans_co)
) WHERE rank <= 10
