-- Sector scores as of the last session of every Monday-start week.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker, name, sector, type
  FROM instruments),
cal AS (SELECT DISTINCT date FROM daily_bars),
keys AS (SELECT max(date) AS k FROM cal GROUP BY date_trunc('week', date)),
win AS (
  SELECT keys.k, cal.date, row_number() OVER (PARTITION BY keys.k ORDER BY cal.date) AS s,
         count(*) OVER (PARTITION BY keys.k) AS n
  FROM keys JOIN cal ON cal.date <= keys.k AND cal.date > CAST(keys.k - INTERVAL 1 YEAR AS DATE)),
anchors AS (
  SELECT k, max(CASE WHEN s = n THEN date END) AS hi,
         max(CASE WHEN s = CASE WHEN n > 63 THEN n - 63 ELSE 1 END THEN date END) AS lo
  FROM win GROUP BY k),
ret AS (
  SELECT a.k, t.ticker, nullif(ph.close, 0) / nullif(pl.close, 0) - 1 AS r
  FROM (SELECT DISTINCT ticker FROM uni WHERE ticker IS NOT NULL) t CROSS JOIN anchors a
  LEFT JOIN prices ph ON ph.ticker = t.ticker AND ph.date = a.hi
  LEFT JOIN prices pl ON pl.ticker = t.ticker AND pl.date = a.lo),
sec AS (
  SELECT a.k, u.sector, avg(ret.r) AS trailing_return
  FROM uni u CROSS JOIN anchors a LEFT JOIN ret ON ret.ticker = u.ticker AND ret.k = a.k
  WHERE u.ticker IS NOT NULL AND u.type = 'sector' AND u.sector IS NOT NULL
  GROUP BY a.k, u.sector),
mom AS (SELECT k, avg(trailing_return) AS mu, stddev_pop(trailing_return) AS sigma, count(*) AS n FROM sec GROUP BY k)
SELECT sec.k AS as_of, sec.sector, sec.trailing_return,
       CASE WHEN sigma IS NULL OR sigma <= 1e-12 THEN 0.0 ELSE (trailing_return - mu) / sigma END AS zscore,
       CAST(CASE WHEN trailing_return IS NULL THEN n + 1
            ELSE 1 + (SELECT count(*) FROM sec s2 WHERE s2.k = sec.k AND s2.trailing_return > sec.trailing_return) END
            AS BIGINT) AS rank
FROM sec JOIN mom ON mom.k = sec.k
