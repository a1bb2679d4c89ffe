-- Date-by-ticker matrix of the benchmark closes and the unpriced NA column.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1)
SELECT d.date,
       max(CASE WHEN p.ticker = 'BM1' THEN p.close END) AS BM1,
       max(CASE WHEN p.ticker = 'BM2' THEN p.close END) AS BM2,
       max(CASE WHEN p.ticker = 'BM3' THEN p.close END) AS BM3,
       max(CASE WHEN p.ticker = 'NA' THEN p.close END) AS "NA"
FROM (SELECT DISTINCT date FROM daily_bars) d LEFT JOIN prices p ON p.date = d.date
GROUP BY d.date
