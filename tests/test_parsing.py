"""Cell parsers on hand-made edge cases, including cells that must be flagged."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from tiffin import schema as S
from tiffin.operators import feed

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in S.FEED_NAMES]
)


def lines(spark, column, values):
    rows = []
    for i, v in enumerate(values):
        row = {n: None for n in S.FEED_NAMES}
        row[column] = v
        rows.append((1, i + 1, *[row[n] for n in S.FEED_NAMES]))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def by_line(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("line_no").collect()]


def test_amounts(spark):
    values = ["1,200.50", "1,5", "1e3", " 3 ", "", None, "abc", ",", "$5", " 7 ", "-0.125", "1.005"]
    out = by_line(feed.parse_amounts(lines(spark, "total", values)), "total", "bad_columns")
    assert out == [
        (Decimal("1200.50"), []),
        (Decimal("15.00"), []),
        (Decimal("1000.00"), []),
        (Decimal("3.00"), []),
        (None, []),
        (None, []),
        (None, ["total"]),
        (None, ["total"]),
        (None, ["total"]),
        (Decimal("7.00"), []),
        (Decimal("-0.13"), []),
        (Decimal("1.01"), []),
    ]


def test_rating_overflow_is_bad(spark):
    out = by_line(feed.parse_amounts(lines(spark, "rating", ["10", "9.99", "4/5"])), "rating", "bad_columns")
    assert out == [(None, ["rating"]), (Decimal("9.99"), []), (None, ["rating"])]


def test_distance(spark):
    values = ["3km", "3 KM", "7", "<1km", "<5km", "", "  ", ">10km", "1,200km", "km", "-1km", "2.345km"]
    out = by_line(feed.parse_distance_km(lines(spark, "distance", values)), "distance_km", "bad")
    assert out == [
        (Decimal("3.00"), False),
        (Decimal("3.00"), False),
        (Decimal("7.00"), False),
        (Decimal("0.50"), False),
        (Decimal("0.50"), False),
        (None, False),
        (None, False),
        (None, True),
        (None, True),
        (None, True),
        (Decimal("-1.00"), False),
        (Decimal("2.35"), False),
    ]


def test_order_time(spark):
    values = [
        "1:5 AM, May 1 2024",
        "01:05 am, may 01 2024",
        "12:00 AM, May 01 2024",
        "12:00 PM, May 01 2024",
        "  11:38   PM,  September 10 2024 ",
        "00:30 AM, May 01 2024",
        "13:30 PM, May 01 2024",
        "11:38 PM, Sep 10 2024",
        "11:38 PM, February 30 2024",
        "",
        None,
    ]
    out = by_line(feed.parse_order_timestamp(lines(spark, "order_placed_at", values)), "order_placed_at", "bad")
    assert out == [
        (dt.datetime(2024, 5, 1, 1, 5), False),
        (dt.datetime(2024, 5, 1, 1, 5), False),
        (dt.datetime(2024, 5, 1, 0, 0), False),
        (dt.datetime(2024, 5, 1, 12, 0), False),
        (dt.datetime(2024, 9, 10, 23, 38), False),
        (None, True),
        (None, True),
        (None, True),
        (None, True),
        (None, False),
        (None, False),
    ]


def test_blank_to_null_keeps_whitespace(spark):
    out = by_line(feed.blank_to_null(lines(spark, "review", ["", "  ", "Très bon", None])), "review")
    assert out == [(None,), ("  ",), ("Très bon",), (None,)]


def test_length_limits_and_parse_errors(spark):
    df = lines(spark, "order_id", ["x" * 50, "y" * 51, "é" * 51])
    feed_files = spark.createDataFrame([(1, "raw/food_delivery/orders/load_date=2025-03-01/a.csv")], "feed_file_id long, path string")
    over = by_line(feed.conform_staging(df, feed_files), "line_no", "column_name", "char_length")
    assert over == [(2, "order_id", 51), (3, "order_id", 51)]
    errors = by_line(feed.feed_parse_errors(df, feed_files), "line_no", "column_name", "reason")
    assert errors == [(2, "order_id", "length"), (3, "order_id", "length")]
