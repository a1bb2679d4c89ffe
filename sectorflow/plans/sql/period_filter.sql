-- Current closes of the six months up to the latest date.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1)
SELECT ticker, date, close FROM prices
WHERE date > CAST((SELECT max(date) FROM daily_bars) - INTERVAL 6 MONTH AS DATE)
  AND date <= (SELECT max(date) FROM daily_bars)
