-- Factor values known on each price date: greatest period_end, then latest available_date.
WITH f AS (
  SELECT ticker, lower(regexp_replace(factor, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS factor,
         period_end, available_date, value
  FROM fundamentals WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT DISTINCT ticker, date FROM daily_bars),
j AS (
  SELECT p.ticker, p.date, f.factor, f.period_end, f.available_date, f.value,
         row_number() OVER (PARTITION BY p.ticker, p.date, f.factor
                            ORDER BY f.period_end DESC, f.available_date DESC, f.value DESC) AS rn
  FROM p JOIN f ON f.ticker = p.ticker AND f.available_date <= p.date)
SELECT ticker, date, factor, period_end, available_date, value FROM j WHERE rn = 1
