-- 63-session trailing return of every ticker in the bars, on the shared calendar of the last year.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
bounds AS (SELECT max(date) AS d, CAST(max(date) - INTERVAL 1 YEAR AS DATE) AS lo FROM daily_bars),
sessions AS (
  SELECT date, row_number() OVER (ORDER BY date) AS s
  FROM (SELECT DISTINCT b.date FROM daily_bars b, bounds WHERE b.date > bounds.lo AND b.date <= bounds.d)),
anchors AS (
  SELECT (SELECT date FROM sessions WHERE s = n) AS hi,
         (SELECT date FROM sessions WHERE s = CASE WHEN n > 63 THEN n - 63 ELSE 1 END) AS lo
  FROM (SELECT max(s) AS n FROM sessions))
SELECT t.ticker, nullif(ph.close, 0) / nullif(pl.close, 0) - 1 AS trailing_return
FROM (SELECT DISTINCT ticker FROM daily_bars) t CROSS JOIN anchors a
LEFT JOIN prices ph ON ph.ticker = t.ticker AND ph.date = a.hi
LEFT JOIN prices pl ON pl.ticker = t.ticker AND pl.date = a.lo
