-- Signal and trade dates per strategy: last session of each week or month, trade at the next session.
WITH cal AS (SELECT date, lead(date) OVER (ORDER BY date) AS nxt FROM (SELECT DISTINCT date FROM daily_bars)),
sig AS (
  SELECT 'weekly' AS kind, date AS signal_date, nxt AS trade_date FROM cal
  WHERE nxt IS NOT NULL AND date_trunc('week', date) <> date_trunc('week', nxt)
  UNION ALL
  SELECT 'monthly', date, nxt FROM cal
  WHERE nxt IS NOT NULL AND date_trunc('month', date) <> date_trunc('month', nxt)),
rd AS (
  SELECT s.strategy_id, sig.signal_date, sig.trade_date
  FROM strategies s JOIN sig ON sig.kind = s.rebalance_period
  WHERE sig.signal_date >= s.start_date AND (s.end_date IS NULL OR sig.signal_date <= s.end_date))
SELECT strategy_id, signal_date, trade_date FROM rd
