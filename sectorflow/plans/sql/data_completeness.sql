-- Share of the latest 252 sessions with a non-null close, per fund-list ticker.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments),
w AS (SELECT date FROM (SELECT DISTINCT date FROM daily_bars) ORDER BY date DESC LIMIT 252),
c AS (SELECT ticker, count(*) AS closes FROM prices WHERE close IS NOT NULL AND date IN (SELECT date FROM w) GROUP BY ticker)
SELECT t.ticker, CAST(coalesce(c.closes, 0) AS BIGINT) AS closes, coalesce(c.closes, 0) / 252.0 AS completeness
FROM (SELECT DISTINCT ticker FROM uni WHERE ticker IS NOT NULL) t LEFT JOIN c ON c.ticker = t.ticker
