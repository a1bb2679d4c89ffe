-- Fund-list rows that scoring would drop or double-count, with reasons in rule order.
WITH c AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker_clean,
         ticker, name, sector, type
  FROM instruments),
d AS (SELECT ticker_clean, count(*) AS listed FROM c WHERE ticker_clean IS NOT NULL GROUP BY 1),
r AS (
  SELECT c.*, list_filter([
      CASE WHEN c.ticker_clean IS NULL THEN 'empty_ticker' END,
      CASE WHEN d.listed > 1 THEN 'duplicate_ticker' END,
      CASE WHEN type IS NULL OR type NOT IN ('sector', 'benchmark') THEN 'bad_type' END,
      CASE WHEN type = 'sector' AND (sector IS NULL OR sector = '') THEN 'missing_sector' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM c LEFT JOIN d ON d.ticker_clean = c.ticker_clean)
SELECT * FROM r WHERE len(reasons) > 0
