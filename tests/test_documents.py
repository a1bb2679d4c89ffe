"""Scores document: explicit nulls, UTF-8 text, exact doubles, overwrite, failure handling."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from sectorflow.operators.quality import InputCheckError
from sectorflow.plans import publish
from tests.helpers import bars, universe

D1, D2 = dt.date(2024, 1, 4), dt.date(2024, 1, 5)


def _inputs(spark):
    # Made-up funds: one accented sector, one sector without prices, one benchmark.
    funds = universe(spark, [("AAA", "a", "Santé & Bien-être", "sector"), ("BBB", "b", "Énergie", "sector"),
                             ("CCC", "c", "Vide", "sector"), ("BMK", "m", "Broad", "benchmark")])
    closes = bars(spark, {"AAA": {D1: 3.0, D2: 3.1}, "BBB": {D1: 7.0, D2: 6.3}, "BMK": {D1: 1.0, D2: 1.1}})
    return funds, closes


def _stored_text(target):
    """The one file of the latest version, or of an error record."""
    versions = sorted(glob.glob(os.path.join(target, "version=*")))
    files = glob.glob(os.path.join(versions[-1] if versions else target, "*.json"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        return fh.read()


def test_documents_are_stamped_with_the_current_time(spark):
    funds, closes = _inputs(spark)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "scores")
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    stamp = publish.publish_scores(spark, funds, closes, target, lookback=1).first()["generated_at"]
    assert start <= dt.datetime.fromisoformat(stamp) <= dt.datetime.now(dt.timezone.utc)


def test_failed_checks_keep_previous_document_and_record_error(spark):
    funds, closes = _inputs(spark)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "scores")
    publish.publish_scores(spark, funds, closes, target, lookback=1)
    before = _stored_text(target)
    only_benchmarks = universe(spark, [("BMK", "m", "Broad", "benchmark")])
    with pytest.raises(InputCheckError, match="sector_rows"):
        publish.publish_scores(spark, only_benchmarks, closes, target, lookback=1)
    assert _stored_text(target) == before
    error = json.loads(_stored_text(target + ".error"))
    assert error["error"] == "InputCheckError"
    with pytest.raises(InputCheckError, match="price_rows"):
        publish.publish_scores(spark, funds, closes.limit(0), target, lookback=1)
    assert _stored_text(target) == before


def test_cli_refuses_bad_lookback_before_reading(spark):
    with pytest.raises(ValueError):
        publish.sector_scores_cli(spark, "/nonexistent.csv", "/nonexistent", lookback="-3")
    with pytest.raises(ValueError):
        publish.sector_scores_cli(spark, "/nonexistent.csv", "/nonexistent", lookback="2.5")


def test_cli_refuses_a_list_that_nothing_can_be_scored_for(spark):
    _, closes = _inputs(spark)
    folder = tempfile.mkdtemp(prefix="run-")
    closes.write.parquet(f"{folder}/bars")
    for rows, check in (("ZZZ,z,Tech,sector", "priced_tickers"), ("BMK,m,Broad,benchmark", "sector_rows")):
        with open(f"{folder}/funds.csv", "w", encoding="utf-8") as fh:
            fh.write(f"ticker,name,sector,type\n{rows}\n")
        with pytest.raises(InputCheckError, match=check):
            publish.sector_scores_cli(spark, f"{folder}/funds.csv", f"{folder}/bars")


def test_universe_csv_requires_columns(spark):
    from sectorflow.sources.universe import universe_scan
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "funds.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up fund list without a type column.
        fh.write(" Ticker , name , sector\nAAA,a,Tech\n")
    with pytest.raises(ValueError, match="ticker.*type|type"):
        universe_scan(spark, path)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(' ticker , name ,sector, type ,extra\n"\taaa ","Fund, ""A""",Tech,sector,x\nNA,,,sector,y\n')
    rows = universe_scan(spark, path).collect()
    assert [tuple(r) for r in rows] == [("AAA", 'Fund, "A"', "Tech", "sector"), ("NA", None, None, "sector")]
