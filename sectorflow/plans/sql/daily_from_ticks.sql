-- Daily OHLCV bars per UTC date from de-duplicated trades with usable prices.
WITH t AS (SELECT DISTINCT * FROM ticks WHERE NOT isnan(price) AND price > 0)
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS date,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM t GROUP BY 1, 2
