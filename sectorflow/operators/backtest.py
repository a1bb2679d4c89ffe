"""Backtests as table work: rebalance dates, target weights, drift, costs, returns, metrics.

Target weights never depend on equity, so each holding period can be valued
on its own and the periods chained with one running product; there is no
day-by-day simulation loop. Every table carries a strategy key (``sid``), so
one job evaluates any number of strategies. Windows are partitioned by
strategy (and holding period) and each partition holds at most one row per
session, so they are bounded by the length of history.

Conventions: signals on the last session of each week or month, trades at
the next session's close; drifted weight of a holding since trade date t0 is
``w * close(t) / close(t0) / G(t)`` with ``G(t) = sum(w * close(t) /
close(t0))`` on forward-filled closes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.operators.calendar import SessionCalendar, dense_panel

YEAR = 252


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Deal rows that are about to grow into many over all shuffle partitions.

    Adaptive execution sizes tasks by the rows they read, and would put a short
    list of strategies into one task, with all their sessions and holdings.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def calendar_signals(calendar: SessionCalendar, spark: SparkSession) -> DataFrame:
    """``rebalance_period, signal_date, trade_date`` for weekly and monthly periods.

    A signal is the last session of its Monday-start week or calendar month
    and trades at the next session; the last session never signals.
    """
    rows = []
    dates = calendar.dates
    for i in range(len(dates) - 1):
        d, nxt = dates[i], dates[i + 1]
        if d.isocalendar()[:2] != nxt.isocalendar()[:2]:
            rows.append(("weekly", d, nxt))
        if (d.year, d.month) != (nxt.year, nxt.month):
            rows.append(("monthly", d, nxt))
    return F.broadcast(spark.createDataFrame(rows, "rebalance_period string, signal_date date, trade_date date"))


def rebalance_dates(plans: DataFrame, signals: DataFrame) -> DataFrame:
    """``sid, signal_date, trade_date`` per strategy within its signal range.

    ``plans`` has ``sid, rebalance_period, start_date, end_date`` (signal
    dates in ``[start_date, end_date]``, a NULL bound open). An equi-join on
    the period kind, then a filter.
    """
    joined = plans.select("sid", "rebalance_period", "start_date", "end_date").join(signals, "rebalance_period")
    in_range = (F.col("start_date").isNull() | (F.col("signal_date") >= F.col("start_date"))) & \
               (F.col("end_date").isNull() | (F.col("signal_date") <= F.col("end_date")))
    return joined.filter(in_range).select("sid", "signal_date", "trade_date")


def top_k_weights(candidates: DataFrame, k_col: str = "top_k", name_col: str = "ticker",
                  most: int | None = None) -> DataFrame:
    """Equal weights on the ``top_k`` highest non-null scores per ``(sid, signal_date)``.

    Ties are broken by ``name_col``; ``candidates`` carries ``sid,
    signal_date, trade_date, <name_col>, score, top_k``; ``most`` is the largest
    ``top_k`` there, if known.
    """
    usable = candidates.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    w = Window.partitionBy("sid", "signal_date").orderBy(F.desc("score"), F.asc(name_col))
    picked = usable.withColumn("pos", F.row_number().over(w))
    if most is not None:
        # A fixed limit lets Spark drop the rest of each group before the shuffle.
        picked = picked.filter(F.col("pos") <= most)
    picked = picked.filter(F.col("pos") <= F.col(k_col))
    taken = Window.partitionBy("sid", "signal_date")
    return picked.withColumn("weight", F.lit(1.0) / F.count(F.lit(1)).over(taken)).drop("pos")


def held_closes(closes: DataFrame, weights: DataFrame, calendar: SessionCalendar, spark: SparkSession) -> DataFrame:
    """Forward-filled closes of every ticker that is ever held: ``ticker, date, px``."""
    held = weights.select("ticker").distinct()
    panel = dense_panel(closes, held, calendar, spark)
    w = Window.partitionBy("ticker").orderBy("session").rowsBetween(Window.unboundedPreceding, 0)
    return panel.select("ticker", "date", F.last("close", ignorenulls=True).over(w).alias("px"))


def _periods(trades: DataFrame, calendar: SessionCalendar, spark: SparkSession, plans: DataFrame) -> DataFrame:
    """``sid, date, t0, reported``: every session from a strategy's first trade to its end, with
    the last trade date strictly before it (NULL on the first trade date).

    A signal on the last day trades a session later. Holdings are valued up to
    that trade too, so that it is measured against what was held; such a session
    is not ``reported``. Each trade lists the numbers of the sessions up to the
    next one, which an equi-join with the calendar turns into dates; only the
    trades are sorted, never their sessions.
    """
    sessions = calendar.to_df(spark)
    numbered = trades.join(sessions.select(F.col("date").alias("trade_date"), "session"), "trade_date")
    end = F.coalesce(F.col("end_date"), F.lit(calendar.last).cast("date"))
    ended = numbered.join(plans.select("sid", end.alias("stop")), "sid")
    w = Window.partitionBy("sid").orderBy("session")
    spans = spread(ended, "sid").select(
        "sid", "trade_date", "stop", F.col("session").alias("traded"), F.lead("session").over(w).alias("next"),
        (F.col("session") + F.when(F.lag("session").over(w).isNull(), 0).otherwise(1)).alias("from"))
    to = F.coalesce("next", F.lit(len(calendar)))
    listed = spans.withColumn("session", F.explode(F.when(F.col("from") <= to, F.sequence("from", to))))
    dated = listed.join(sessions, "session").withColumn("reported", F.col("date") <= F.col("stop"))
    return dated.filter("reported or next is not null or session = traded").select(
        "sid", "date", F.when(F.col("session") > F.col("traded"), F.col("trade_date")).alias("t0"), "reported")


def drifted_growth(weights: DataFrame, periods: DataFrame, px: DataFrame) -> DataFrame:
    """Per ``sid, date, t0, ticker``: ``w * px(date) / px(t0)`` for holdings set at ``t0``, as ``g``."""
    # Both lookups join the same columns under the same names, so prices are made and shuffled once.
    base = weights.withColumnRenamed("trade_date", "date").join(px, ["ticker", "date"], "left")
    holdings = base.select("sid", F.col("date").alias("t0"), "ticker", "weight", F.col("px").alias("px0"))
    rows = periods.filter(F.col("t0").isNotNull()).join(holdings, ["sid", "t0"])
    rows = rows.join(px, ["ticker", "date"], "left")
    return rows.select("sid", "date", "t0", "reported", "ticker", "weight",
                       (F.col("weight") * F.try_divide(F.col("px"), F.col("px0"))).alias("g"))


def turnover_costs(weights: DataFrame, trades: DataFrame, plans: DataFrame, growth: DataFrame) -> DataFrame:
    """``sid, trade_date, traded, turnover, cost`` at every trade date.

    ``traded`` sums ``|new weight - drifted weight just before the trade|``
    over the union of old and new holdings (a full outer join); with nothing
    held before, the first purchase trades 1.
    """
    # Only trade dates matter, and each whole (sid, date, t0) group is kept or
    # dropped, so trade dates are picked before the per-group total.
    at_trades = growth.join(trades.select("sid", F.col("trade_date").alias("date")), ["sid", "date"], "left_semi")
    held = Window.partitionBy("sid", "date", "t0")
    before = at_trades.select(
        "sid", F.col("date").alias("trade_date"), "ticker",
        F.try_divide(F.col("g"), F.sum("g").over(held)).alias("old"))
    new = weights.select("sid", "trade_date", "ticker", F.col("weight").alias("new"))
    both = new.join(before, ["sid", "trade_date", "ticker"], "full")
    traded = both.groupBy("sid", "trade_date").agg(
        F.sum(F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))).alias("traded"))
    out = trades.select("sid", "trade_date").join(traded, ["sid", "trade_date"], "left") \
        .join(plans.select("sid", "cost_bps"), "sid")
    tr = F.coalesce(F.col("traded"), F.lit(0.0))
    return out.select("sid", "trade_date", tr.alias("traded"), (tr / 2).alias("turnover"),
                      (tr * F.col("cost_bps") / 10000.0).alias("cost"))


def backtest_returns(periods: DataFrame, growth: DataFrame, costs: DataFrame) -> DataFrame:
    """``sid, date, gross, ret, equity, drawdown`` per strategy and session.

    ``gross = G(t) / G(t-1) - 1`` within a holding period (``G(t0) = 1``), 0
    before the first holdings or in cash; the trade cost of a session is
    taken from its return; equity is the running product of ``1 + ret``. After
    a total loss the holdings stay worth nothing, with a gross return of 0.
    """
    total = growth.groupBy("sid", "date", "t0").agg(F.sum("g").alias("g_sum"))
    within = Window.partitionBy("sid", "t0").orderBy("date")
    gross_g = total.select("sid", "date", (F.try_divide(F.col("g_sum"), F.coalesce(F.lag("g_sum").over(within), F.lit(1.0))) - 1)
                           .alias("gross"))
    rows = periods.select("sid", "date").join(gross_g, ["sid", "date"], "left") \
        .join(costs.select("sid", F.col("trade_date").alias("date"), "cost"), ["sid", "date"], "left")
    gross = F.coalesce(F.col("gross"), F.lit(0.0))
    ret = (F.lit(1.0) + gross) * (F.lit(1.0) - F.coalesce(F.col("cost"), F.lit(0.0))) - 1
    rows = rows.select("sid", "date", gross.alias("gross"), ret.alias("ret"))
    run = Window.partitionBy("sid").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("equity", F.product(F.col("ret") + 1).over(run))
    peak = F.greatest(F.lit(1.0), F.max("equity").over(run))
    return rows.withColumn("drawdown", F.col("equity") / peak - 1)


def backtest_metrics(returns: DataFrame, costs: DataFrame) -> DataFrame:
    """``sid, sessions, cagr, max_drawdown, vol, sharpe, turnover`` per strategy with returns."""
    per = returns.groupBy("sid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max_by("equity", "date").alias("final"),
        F.min("drawdown").alias("max_drawdown"),
        F.avg("ret").alias("mean"),
        F.stddev_samp("ret").alias("sd"))
    turn = costs.groupBy("sid").agg(F.sum("turnover").alias("turn"))
    per = per.join(turn, "sid", "left")
    vol = F.when(F.col("sessions") >= 2, F.col("sd") * F.lit(math.sqrt(YEAR)))
    return per.select(
        "sid", F.col("sessions").cast("bigint").alias("sessions"),
        (F.pow(F.col("final"), F.lit(float(YEAR)) / F.col("sessions")) - 1).alias("cagr"),
        "max_drawdown", vol.alias("vol"),
        F.when(vol.isNotNull() & (vol != 0), F.col("mean") * YEAR / vol).alias("sharpe"),
        (F.coalesce(F.col("turn"), F.lit(0.0)) * YEAR / F.col("sessions")).alias("turnover"))


def run_backtest(spark: SparkSession, plans: DataFrame, weights: DataFrame, trades: DataFrame,
                 closes: DataFrame, calendar: SessionCalendar) -> dict:
    """Turnover, daily returns, metrics and valued holdings for weights already chosen.

    ``plans``: ``sid, cost_bps, end_date`` (returns end at ``end_date``
    inclusive, NULL for the last session); ``weights``: ``sid, trade_date,
    ticker, weight``; ``trades``: ``sid, trade_date`` (every trade date, also
    those holding cash).
    """
    from sectorflow.session import checkpoint_root
    checkpoint_root(spark)
    px = held_closes(closes, weights, calendar, spark)
    periods = _periods(trades, calendar, spark, plans).checkpoint()
    # Valued holdings feed both the turnover and the returns; a reliable
    # checkpoint in the shared folder cuts the lineage so neither recomputes it.
    growth = drifted_growth(weights, periods, px).checkpoint()
    costs = turnover_costs(weights, trades, plans, growth)
    returns = backtest_returns(periods.filter("reported"), growth, costs)
    metrics = backtest_metrics(returns, costs)
    return {"turnover": costs, "returns": returns, "metrics": metrics, "growth": growth}
