-- Distinct delivered bars breaking a sanity rule, with the rules in order.
WITH b AS (SELECT DISTINCT ticker, date, ingested_at, open, high, low, close, adj_close, volume FROM daily_bars),
r AS (
  SELECT *,
    list_filter([
      CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 'missing_close' END,
      CASE WHEN (close IS NOT NULL AND NOT isnan(close) AND close <= 0)
             OR (adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close <= 0) THEN 'nonpositive_close' END,
      CASE WHEN high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND (
                 high < low
              OR (open IS NOT NULL AND NOT isnan(open) AND (open < low OR open > high))
              OR (close IS NOT NULL AND NOT isnan(close) AND (close < low OR close > high))) THEN 'bad_range' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM b)
SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM r WHERE len(reasons) > 0
