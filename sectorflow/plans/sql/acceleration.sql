-- Change in 63-session momentum against 63 sessions earlier, z-scored per session.
WITH prices AS (
  SELECT ticker, date, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS close
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) = 1),
uni AS (
  SELECT nullif(upper(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') AS ticker, name, sector, type
  FROM instruments),
st AS (
  SELECT DISTINCT ticker FROM uni
  WHERE ticker IS NOT NULL AND type = 'sector' AND ticker IN (SELECT ticker FROM daily_bars)),
panel AS (
  SELECT st.ticker, c.date, p.close
  FROM st CROSS JOIN (SELECT DISTINCT date FROM daily_bars) c
  LEFT JOIN prices p ON p.ticker = st.ticker AND p.date = c.date),
f AS (
  SELECT ticker, period_end, available_date, value FROM fundamentals
  WHERE lower(regexp_replace(factor, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = 'value' AND value IS NOT NULL AND NOT isnan(value)),
val AS (
  SELECT k.ticker, k.date, f.value
  FROM (SELECT DISTINCT ticker, date FROM daily_bars) k JOIN f ON f.ticker = k.ticker AND f.available_date <= k.date
  QUALIFY row_number() OVER (PARTITION BY k.ticker, k.date
                             ORDER BY f.period_end DESC, f.available_date DESC, f.value DESC) = 1),
r1 AS (
  SELECT ticker, date, close,
         close / nullif(lag(close, 63) OVER w, 0) - 1 AS m3,
         close / nullif(lag(close, 126) OVER w, 0) - 1 AS m6,
         close / nullif(lag(close, 252) OVER w, 0) - 1 AS m12,
         close / nullif(lag(close) OVER w, 0) - 1 AS ret,
         count(close) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS closes_year
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)),
r2 AS (
  SELECT *, m3 - lag(m3, 63) OVER w AS accel,
         CASE WHEN count(ret) OVER w63 = 63 THEN stddev_samp(ret) OVER w63 * sqrt(252) END AS vol63,
         CASE WHEN count(ret) OVER w21 = 21 THEN stddev_samp(ret) OVER w21 * sqrt(252) END AS vol21
  FROM r1
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
raw AS (SELECT r2.*, val.value FROM r2 LEFT JOIN val ON val.ticker = r2.ticker AND val.date = r2.date),
zs AS (
  SELECT *, CASE WHEN m3 IS NULL THEN NULL WHEN stddev_pop(m3) OVER d IS NULL OR stddev_pop(m3) OVER d <= 1e-12 THEN 0.0 ELSE (m3 - avg(m3) OVER d) / stddev_pop(m3) OVER d END AS z3,
         CASE WHEN m6 IS NULL THEN NULL WHEN stddev_pop(m6) OVER d IS NULL OR stddev_pop(m6) OVER d <= 1e-12 THEN 0.0 ELSE (m6 - avg(m6) OVER d) / stddev_pop(m6) OVER d END AS z6,
         CASE WHEN m12 IS NULL THEN NULL WHEN stddev_pop(m12) OVER d IS NULL OR stddev_pop(m12) OVER d <= 1e-12 THEN 0.0 ELSE (m12 - avg(m12) OVER d) / stddev_pop(m12) OVER d END AS z12,
         CASE WHEN accel IS NULL THEN NULL WHEN stddev_pop(accel) OVER d IS NULL OR stddev_pop(accel) OVER d <= 1e-12 THEN 0.0 ELSE (accel - avg(accel) OVER d) / stddev_pop(accel) OVER d END AS accel_z,
         CASE WHEN vol63 IS NULL THEN NULL WHEN stddev_pop(vol63) OVER d IS NULL OR stddev_pop(vol63) OVER d <= 1e-12 THEN 0.0 ELSE (vol63 - avg(vol63) OVER d) / stddev_pop(vol63) OVER d END AS vol_z,
         CASE WHEN value IS NULL THEN NULL WHEN stddev_pop(value) OVER d IS NULL OR stddev_pop(value) OVER d <= 1e-12 THEN 0.0 ELSE (value - avg(value) OVER d) / stddev_pop(value) OVER d END AS value_z
  FROM raw WINDOW d AS (PARTITION BY date)),
mz AS (
  SELECT *, (coalesce(z3, 0) + coalesce(z6, 0) + coalesce(z12, 0))
            / nullif((z3 IS NOT NULL)::INT + (z6 IS NOT NULL)::INT + (z12 IS NOT NULL)::INT, 0) AS momentum_z
  FROM zs),
sc AS (
  SELECT *, 0.5 * momentum_z AS c_m, 0.2 * coalesce(accel_z, 0) AS c_a, -0.2 * coalesce(vol_z, 0) AS c_v,
         0.1 * coalesce(value_z, 0) AS c_f
  FROM mz),
scored AS (
  SELECT *, c_m + c_a + c_v + c_f AS score FROM sc),
conf AS (
  SELECT *, stddev_pop(score) OVER (PARTITION BY date) AS s FROM scored),
fin AS (
  SELECT *, CASE WHEN score IS NULL OR s IS NULL OR vol21 IS NULL THEN 0.0
                 ELSE cbrt(closes_year / 252.0 * s / (1 + s) / (1 + vol21)) END AS confidence,
         struct_pack(momentum := c_m, accel := c_a, vol := c_v, value := c_f) AS weight_breakdown
  FROM conf)
SELECT ticker, date, accel, accel_z FROM fin
