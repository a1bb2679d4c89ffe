"""Small frames built by the tests themselves."""

import datetime as dt

BAR_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, "
              "adj_close double, volume bigint, ingested_at timestamp")
UNIVERSE_SCHEMA = "ticker string, name string, sector string, type string"
DELIVERED = dt.datetime(2024, 2, 1, 22, 0, 0)


def bars(spark, closes, delivered=DELIVERED):
    """Bars from ``{ticker: {date: close}}``; every price field is the close."""
    rows = []
    for ticker, series in closes.items():
        for day, close in series.items():
            rows.append((ticker, day, close, close, close, close, close, 100, delivered))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def universe(spark, rows):
    return spark.createDataFrame(rows, UNIVERSE_SCHEMA)


def by_key(frame, key="sector"):
    return {r[key]: r for r in frame.collect()}
