-- Padded one-session returns of priced fund-list tickers; all-null sessions dropped.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments),
t AS (SELECT DISTINCT ticker FROM uni WHERE ticker IS NOT NULL AND ticker IN (SELECT ticker FROM daily_bars)),
panel AS (
  SELECT t.ticker, d.date, p.close
  FROM t CROSS JOIN (SELECT DISTINCT date FROM daily_bars) d
  LEFT JOIN prices p ON p.date = d.date AND p.ticker = t.ticker),
padded AS (
  SELECT ticker, date, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM panel),
rets AS (SELECT ticker, date, p / nullif(lag(p) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM padded)
SELECT ticker, date, ret FROM rets
WHERE date IN (SELECT date FROM rets GROUP BY date HAVING count(ret) > 0)
