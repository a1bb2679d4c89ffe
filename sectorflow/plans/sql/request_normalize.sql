-- One row per request with cleaned tickers, unknown symbols, granularity and a validity verdict.
WITH rq AS (SELECT * FROM api_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
e AS (SELECT request_id, unnest(tickers) AS raw, generate_subscripts(tickers, 1) AS pos FROM rq),
c AS (
  SELECT request_id, t, min(pos) AS pos
  FROM (SELECT request_id, pos, nullif(upper(regexp_replace(raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS t FROM e) WHERE t IS NOT NULL GROUP BY request_id, t),
known AS (
  SELECT DISTINCT t FROM (
    SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS t FROM instruments
    UNION ALL SELECT ticker FROM daily_bars) WHERE t IS NOT NULL),
agg AS (
  SELECT c.request_id, list(c.t ORDER BY c.pos) AS tickers,
         list(c.t ORDER BY c.pos) FILTER (WHERE k.t IS NULL) AS unknown, count(k.t) AS n_known
  FROM c LEFT JOIN known k ON k.t = c.t GROUP BY c.request_id)
SELECT rq.request_id, rq.endpoint, timezone('UTC', rq.received_at) AS received_at,
       coalesce(agg.tickers, []::VARCHAR[]) AS tickers, coalesce(agg.unknown, []::VARCHAR[]) AS unknown,
       coalesce(rq.granularity, 'daily') AS granularity_clean,
       coalesce(agg.n_known, 0) > 0
         AND (rq.start_date IS NULL OR rq.end_date IS NULL OR rq.start_date < rq.end_date)
         AND (rq.endpoint <> 'backtest' OR rq.rebalance_period IS NULL OR rq.rebalance_period IN ('weekly', 'monthly'))
         AS valid
FROM rq LEFT JOIN agg ON agg.request_id = rq.request_id
