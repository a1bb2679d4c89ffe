-- Fund-list tickers without any bar.
WITH uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments)
SELECT DISTINCT ticker FROM uni WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM daily_bars)
