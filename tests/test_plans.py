"""Physical plans: filters reach the Parquet scan, Python runs only where recursion needs it."""

import pytest

from sectorflow.plans import factors, indicators, market, sectors


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list:
    return [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]


def test_trailing_return_reads_only_anchor_dates(spark, tables):
    plan = _plan(sectors.sector_scores(spark, tables))
    assert "PushedFilters: [In(date," in plan or "PushedFilters: [IsNotNull(date), In(date," in plan
    assert "ReadSchema: struct<ticker:string,date:date,adj_close:double,ingested_at:timestamp>" in plan


def test_date_range_reaches_the_scan(spark, tables):
    plan = _plan(market.date_range_filter(spark, tables))
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan and "LessThan(date,2026-01-01)" in plan


@pytest.mark.parametrize("job", [sectors.sector_scores, sectors.score_history, market.simple_returns,
                                 indicators.sma, factors.composite_score])
def test_no_python_in_relational_plans(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_recursive_indicators_use_one_grouped_pass(spark, tables):
    plan = _plan(indicators.macd(spark, tables))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_windows_over_the_panel_need_no_shuffle(spark, tables):
    from sectorflow.operators.calendar import SessionCalendar
    from sectorflow.operators.indicators import momentum, panel_of
    from sectorflow.sources.bars import close_select
    from sectorflow.sources.tables import read_table
    bars = read_table(spark, tables, "daily_bars")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(momentum(panel_of(close_select(bars), SessionCalendar.from_bars(bars), spark)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above_the_panel = plan.split("Generate explode")[0]
    assert "Window" in above_the_panel and "Exchange" not in above_the_panel


def test_bar_tickers_are_reduced_before_the_semi_join(spark, tables):
    from sectorflow.operators import factors as fac
    from sectorflow.sources.tables import read_table
    tickers = fac.sector_tickers(read_table(spark, tables, "instruments"), read_table(spark, tables, "daily_bars"))
    lines = _plan(tickers).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "daily_bars" in line]
    assert scans
    for i in scans:
        assert any("HashAggregate(keys=[ticker" in line for line in lines[max(0, i - 4):i])
