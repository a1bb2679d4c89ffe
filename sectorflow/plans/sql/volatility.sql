-- Annualised 63-session deviation of one-session returns, NULL unless all 63 exist.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
panel AS (
  SELECT t.ticker, d.date, p.close
  FROM (SELECT DISTINCT ticker FROM daily_bars) t CROSS JOIN (SELECT DISTINCT date FROM daily_bars) d
  LEFT JOIN prices p ON p.date = d.date AND p.ticker = t.ticker),
r AS (SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM panel)
SELECT ticker, date,
       CASE WHEN count(ret) OVER w = 63 THEN stddev_samp(ret) OVER w * sqrt(252) END AS volatility
FROM r
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
