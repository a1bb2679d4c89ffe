"""Command line: score sectors from a fund-list CSV and a folder of stored bars.

    python -m sectorflow.cli --universe funds.csv --bars daily_bars.parquet \
        [--period 1y] [--lookback 63] [--publish OUT]

Prints the sector table in rank order; with ``--publish`` also writes the
scores document to ``OUT``.
"""

from __future__ import annotations

import argparse
import sys

from sectorflow.plans.publish import parse_lookback, publish_scores, sector_scores_cli
from sectorflow.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Rank sectors by the trailing return of their funds.")
    parser.add_argument("--universe", required=True, help="fund-list CSV with ticker,name,sector,type")
    parser.add_argument("--bars", required=True, help="Parquet folder or file of daily bars")
    parser.add_argument("--period", default="1y")
    parser.add_argument("--lookback", default="63")
    parser.add_argument("--master", default=None, help="Spark master (defaults to the environment's)")
    parser.add_argument("--publish", default=None, help="folder whose current scores document to replace")
    args = parser.parse_args(argv)
    lookback = parse_lookback(args.lookback)
    spark = build_session(args.master) if args.master else build_session()
    rows = sector_scores_cli(spark, args.universe, args.bars, args.period, lookback).collect()
    for r in rows:
        ret = "-" if r["trailing_return"] is None else f"{r['trailing_return'] * 100:.2f}%"
        z = "-" if r["zscore"] is None else f"{r['zscore']:.2f}"
        print(f"{r['position']:>3}  {r['sector']:<30} {ret:>9} {z:>7} {r['rank']:>4}")
    if args.publish:
        from sectorflow.sources.universe import universe_scan
        publish_scores(spark, universe_scan(spark, args.universe),
                       spark.read.parquet(args.bars), args.publish, args.period, lookback)
    return 0


if __name__ == "__main__":
    sys.exit(main())
