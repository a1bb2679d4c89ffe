-- The benchmark matrix as long rows: every date for each requested ticker.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1)
SELECT t.ticker, d.date, p.close
FROM (SELECT DISTINCT date FROM daily_bars) d
CROSS JOIN (VALUES ('BM1'), ('BM2'), ('BM3'), ('NA')) t(ticker)
LEFT JOIN prices p ON p.date = d.date AND p.ticker = t.ticker
