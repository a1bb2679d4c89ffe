-- Every fund-list ticker on every session, NULL without a bar.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments)
SELECT t.ticker, d.date, p.close
FROM (SELECT DISTINCT ticker FROM uni WHERE ticker IS NOT NULL) t
CROSS JOIN (SELECT DISTINCT date FROM daily_bars) d
LEFT JOIN prices p ON p.date = d.date AND p.ticker = t.ticker
