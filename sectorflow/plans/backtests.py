"""Backtest jobs over the stored strategies: rebalance dates, weights, costs, returns, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.operators import backtest as bt
from sectorflow.operators import factors as fac
from sectorflow.operators import relative, selection
from sectorflow.operators.attribution import sector_attribution
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.relative import benchmark_tickers
from sectorflow.operators.returns import simple_returns
from sectorflow.operators.scoring import keyed_sector_scores
from sectorflow.plans.factors import FactorInputs
from sectorflow.session import checkpoint_root, fresh_folder
from sectorflow.sources.tables import read_table
from sectorflow.sources.universe import universe


def strategy_score(prefix: str = "w_"):
    """Composite score from z-score columns and per-row weight columns."""
    return (F.col(f"{prefix}momentum") * F.col("momentum_z")
            + F.col(f"{prefix}accel") * F.coalesce(F.col("accel_z"), F.lit(0.0))
            - F.col(f"{prefix}vol") * F.coalesce(F.col("vol_z"), F.lit(0.0))
            + F.col(f"{prefix}value") * F.coalesce(F.col("value_z"), F.lit(0.0)))


class StrategyBacktests:
    """All stored strategies, or other ones in the same form, evaluated in one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, only: list | None = None, strategies: DataFrame | None = None):
        self.spark = spark
        self.inputs = FactorInputs(spark, tables_dir)
        self.strategies = read_table(spark, tables_dir, "strategies") if strategies is None else strategies
        if only is not None:
            self.strategies = self.strategies.filter(F.col("strategy_id").isin(list(only)))
        self.plans = self.strategies.select(
            F.col("strategy_id").alias("sid"), "rebalance_period", "top_k", "cost_bps", "score_source",
            "lookback", "w_momentum", "w_accel", "w_vol", "w_value", "start_date", "end_date")
        self.signals = bt.calendar_signals(self.inputs.calendar, spark)
        self.dates = bt.rebalance_dates(self.plans, self.signals)
        self.most, self.sources = self.plans.agg(F.max("top_k"), F.collect_set("score_source")).first()

    def rebalance_dates(self) -> DataFrame:
        return self.dates.select(F.col("sid").alias("strategy_id"), "signal_date", "trade_date")

    def _ticker_weights(self) -> DataFrame:
        plans = self.plans.filter(F.col("score_source") == "ticker")
        dates = self.dates.join(plans, "sid")
        signal_days = dates.select(F.col("signal_date").alias("date")).distinct()
        # Cross-sections are whole sessions, so keeping only signal sessions
        # before scoring changes no value and skips scoring the other days.
        raw = self.inputs.raw(keep_dates=signal_days)
        scored = fac.cross_section(raw, ("date",))
        cand = dates.join(scored.withColumnRenamed("date", "signal_date"), "signal_date")
        cand = cand.withColumn("score", strategy_score())
        return bt.top_k_weights(cand, most=self.most).select("sid", "signal_date", "trade_date", "ticker", "weight")

    def _sector_weights(self) -> DataFrame:
        plans = self.plans.filter(F.col("score_source") == "sector")
        dates = self.dates.join(plans.select("sid", "lookback", "top_k"), "sid") \
            .withColumn("key", F.concat_ws("|", F.col("lookback").cast("string"), F.col("signal_date").cast("string")))
        specs = {(r["lookback"], r["signal_date"]) for r in dates.select("lookback", "signal_date").distinct().collect()}
        uni = universe(self.inputs.instruments)
        returns, scores = keyed_sector_scores(
            self.spark, uni, self.inputs.bars, self.inputs.calendar,
            [(f"{lb}|{d.isoformat()}", d, lb) for lb, d in sorted(specs)], "mean", "1y")
        cand = dates.join(scores.withColumnRenamed("trailing_return", "score"), "key")
        chosen = bt.top_k_weights(cand, name_col="sector", most=self.most)
        members = uni.filter((F.col("type") == "sector") & F.col("sector").isNotNull()) \
            .select("sector", "ticker").distinct()
        live = returns.filter(F.col("trailing_return").isNotNull()).select("key", "ticker")
        split = chosen.join(members, "sector").join(live, ["key", "ticker"])
        # A chosen sector's weight is shared equally by its funds with a return.
        per_sector = Window.partitionBy("sid", "signal_date", "sector")
        split = split.withColumn("w", F.col("weight") / F.count(F.lit(1)).over(per_sector))
        return split.groupBy("sid", "signal_date", "trade_date", "ticker").agg(F.sum("w").alias("weight"))

    def weights(self) -> DataFrame:
        if not hasattr(self, "_weights"):
            checkpoint_root(self.spark)
            # Weights are small but expensive (the whole factor panel); a reliable
            # checkpoint keeps later stages from recomputing them.
            # Without ticker strategies, factors are not computed at all.
            chosen = self._sector_weights()
            if "ticker" in self.sources:
                chosen = self._ticker_weights().unionByName(chosen)
            self._weights = chosen.checkpoint()
        return self._weights

    def run(self) -> dict:
        if not hasattr(self, "_run"):
            if "ticker" in self.sources:
                # Factors and held prices both need the merged closes; deliveries are merged once.
                folder = fresh_folder(self.spark, "closes")
                self.inputs.closes.write.parquet(folder)
                self.inputs.closes = self.spark.read.parquet(folder)
            trades = self.dates.select("sid", "trade_date")
            self._run = bt.run_backtest(self.spark, self.plans, self.weights(), trades,
                                        self.inputs.closes, self.inputs.calendar)
        return self._run


def rebalance_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StrategyBacktests(spark, tables_dir).rebalance_dates()


def target_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StrategyBacktests(spark, tables_dir).weights().withColumnRenamed("sid", "strategy_id")


def turnover_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StrategyBacktests(spark, tables_dir).run()["turnover"].withColumnRenamed("sid", "strategy_id")


def backtest_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StrategyBacktests(spark, tables_dir).run()["returns"].withColumnRenamed("sid", "strategy_id")


def backtest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StrategyBacktests(spark, tables_dir).run()["metrics"].withColumnRenamed("sid", "strategy_id")


def strategy_backtests(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Evaluate every stored strategy; write weights, daily returns and metrics tables.

    Returns one row per strategy with its name and metrics (sessions 0 and
    NULL metrics when its range holds no trade date). Tables are partitioned
    by strategy and overwritten per strategy, so rerunning some strategies
    replaces only their rows.
    """
    job = StrategyBacktests(spark, tables_dir)
    target = target or fresh_folder(spark, "backtests")
    out = job.run()
    dynamic = {"partitionOverwriteMode": "dynamic"}
    for name, frame in (("weights", job.weights()), ("returns", out["returns"]), ("metrics", out["metrics"])):
        (frame.withColumnRenamed("sid", "strategy_id").repartition("strategy_id").write.mode("overwrite").options(**dynamic)
         .partitionBy("strategy_id").parquet(f"{target}/{name}"))
    metrics = spark.read.parquet(f"{target}/metrics")
    summary = job.strategies.select("strategy_id", "name").join(metrics, "strategy_id", "left")
    return summary.select("strategy_id", "name", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                          "cagr", "max_drawdown", "vol", "sharpe", "turnover")


def strategy_vs_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored strategy's backtest beside every benchmark fund."""
    job = StrategyBacktests(spark, tables_dir)
    benchmarks = benchmark_tickers(universe(job.inputs.instruments))
    returns = simple_returns(job.inputs.closes, benchmarks, job.inputs.calendar, spark)
    return relative.strategy_vs_benchmark(job.run()["returns"], returns).withColumnRenamed("sid", "strategy_id")


def strategy_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sector gave to every stored strategy's return, and how heavily it was held."""
    job = StrategyBacktests(spark, tables_dir)
    run = job.run()
    return sector_attribution(run["growth"], run["returns"], fac.ticker_sectors(job.inputs.instruments)) \
        .withColumnRenamed("sid", "strategy_id")


def walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sector strategy's settings that each month's past would have picked, and what they then earned."""
    start = SessionCalendar.from_bars(read_table(spark, tables_dir, "daily_bars")).dates[:1]
    candidates = selection.candidate_strategies(spark, start[0] if start else None)
    job = StrategyBacktests(spark, tables_dir, strategies=candidates)
    settings = candidates.select(F.col("strategy_id").alias("sid"), *selection.SETTINGS)
    return selection.walk_forward(job.run()["returns"], settings)
