-- Pre-publication checks with their counts.
WITH uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments),
c AS (
  SELECT 'price_rows' AS "check", (SELECT count(*) FROM daily_bars) AS n
  UNION ALL SELECT 'priced_tickers', (SELECT count(DISTINCT ticker) FROM uni WHERE ticker IN (SELECT ticker FROM daily_bars))
  UNION ALL SELECT 'sector_rows', (SELECT count(*) FROM uni WHERE ticker IS NOT NULL AND type = 'sector')
  UNION ALL SELECT 'null_tickers', (SELECT count(*) FROM uni WHERE ticker IS NULL)
  UNION ALL SELECT 'duplicate_tickers', (SELECT count(*) FROM (SELECT ticker FROM uni WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_price_keys', (SELECT count(*) FROM (SELECT ticker, date FROM daily_bars GROUP BY ticker, date HAVING count(*) > 1)))
SELECT "check", CAST(n AS BIGINT) AS n,
       CASE WHEN "check" IN ('price_rows', 'priced_tickers', 'sector_rows') THEN n > 0 ELSE n = 0 END AS passed
FROM c
