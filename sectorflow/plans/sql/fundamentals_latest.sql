-- Latest version of each factor value per ticker and fiscal quarter.
WITH f AS (
  SELECT ticker, lower(regexp_replace(factor, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS factor,
         period_end, available_date, value
  FROM fundamentals)
SELECT ticker, factor, period_end, max(available_date) AS available_date,
       CASE WHEN isnan(arg_max_null(value, available_date)) THEN NULL ELSE arg_max_null(value, available_date) END AS value,
       count(DISTINCT available_date) AS versions
FROM f WHERE factor IN ('value', 'quality', 'earnings_yield', 'leverage')
GROUP BY 1, 2, 3
