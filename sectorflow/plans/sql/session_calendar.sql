-- Distinct bar dates numbered in order.
SELECT date, row_number() OVER (ORDER BY date) AS session FROM (SELECT DISTINCT date FROM daily_bars)
