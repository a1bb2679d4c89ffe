-- OHLCV series per market-data request and cleaned ticker for the range and granularity.
WITH rq AS (SELECT * FROM api_requests WHERE endpoint = 'market_data'
            QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
e AS (SELECT request_id, unnest(tickers) AS raw, generate_subscripts(tickers, 1) AS pos FROM rq),
c AS (
  SELECT request_id, t, min(pos) AS pos
  FROM (SELECT request_id, pos, nullif(upper(regexp_replace(raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS t FROM e) WHERE t IS NOT NULL GROUP BY request_id, t),
cur AS (
  SELECT ticker, date, CAST(date AS TIMESTAMP) AS ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close, volume
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
t AS (SELECT DISTINCT * FROM ticks WHERE NOT isnan(price) AND price > 0),
hb AS (
  SELECT ticker, date_trunc('hour', timezone('UTC', ts)) AS ts, first(price ORDER BY ts, seq) AS open, max(price) AS high,
         min(price) AS low, last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume
  FROM t GROUP BY 1, 2),
bars AS (
  SELECT 'daily' AS g, ticker, date, ts, open, high, low, close, volume FROM cur
  UNION ALL
  SELECT 'hourly', ticker, CAST(ts AS DATE), ts, open, high, low, close, volume FROM hb),
req AS (
  SELECT c.request_id, c.t AS ticker, rq.start_date, rq.end_date,
         CASE WHEN rq.granularity = 'hourly' THEN 'hourly' ELSE 'daily' END AS g
  FROM c JOIN rq ON rq.request_id = c.request_id)
SELECT req.request_id, req.ticker, req.g AS granularity,
       coalesce(list(struct_pack(ts := b.ts, open := b.open, high := b.high, low := b.low, close := b.close,
                                 volume := b.volume) ORDER BY b.ts) FILTER (WHERE b.ts IS NOT NULL), []) AS bars
FROM req LEFT JOIN bars b ON b.ticker = req.ticker AND b.g = req.g
  AND (req.start_date IS NULL OR b.date >= req.start_date) AND (req.end_date IS NULL OR b.date < req.end_date)
GROUP BY 1, 2, 3
