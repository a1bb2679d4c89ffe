-- Fund-list rows of type exactly 'sector' with a usable ticker.
WITH uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker,
         name, sector, type
  FROM instruments)
SELECT ticker, name, sector, type FROM uni WHERE ticker IS NOT NULL AND type = 'sector'
