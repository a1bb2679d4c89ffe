-- Monday-start weekly bars from current daily bars.
WITH cur AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, ingested_at
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1)
SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS week_start,
       arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, date) AS close, arg_max_null(adj_close, date) AS adj_close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM cur GROUP BY 1, 2
