-- Stored and normalised ticker of every fund-list row.
SELECT ticker AS raw,
       nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker
FROM instruments
