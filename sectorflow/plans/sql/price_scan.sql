-- Last year's current closes of fund-list tickers.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments)
SELECT ticker, date, close FROM prices
WHERE ticker IN (SELECT ticker FROM uni WHERE ticker IS NOT NULL)
  AND date > CAST((SELECT max(date) FROM daily_bars) - INTERVAL 1 YEAR AS DATE)
  AND date <= (SELECT max(date) FROM daily_bars)
