-- 63-session return on every panel cell.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
panel AS (
  SELECT t.ticker, d.date, p.close
  FROM (SELECT DISTINCT ticker FROM daily_bars) t CROSS JOIN (SELECT DISTINCT date FROM daily_bars) d
  LEFT JOIN prices p ON p.date = d.date AND p.ticker = t.ticker)
SELECT ticker, date, close / nullif(lag(close, 63) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS momentum
FROM panel
