-- First-half-2026 bars of fund-list tickers as one date-ordered list per ticker.
WITH cur AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, ingested_at
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments)
SELECT ticker, list(struct_pack(date := date, open := open, high := high, low := low, close := close,
                                volume := volume) ORDER BY date) AS data
FROM cur
WHERE date >= DATE '2026-01-01' AND date < DATE '2026-07-01'
  AND ticker IN (SELECT ticker FROM uni WHERE ticker IS NOT NULL)
GROUP BY ticker
