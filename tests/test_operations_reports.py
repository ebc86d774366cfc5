"""Kitchen load, dish pairs, restaurant history and the load report, against brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiffin.operators import reports, warehouse
from tiffin.plans import queries as Q
from tiffin.plans.warehouse_build import build


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_kitchen_load_peaks(spark, folder):
    built = build(spark, folder)
    ids = {r.restaurant_key: r.restaurant_id for r in built.dim_restaurant.collect()}
    orders = defaultdict(list)
    used = built.fact.filter("order_placed_at is not null and kpt_duration_minutes > 0")
    for key, _, at, minutes in used.select("restaurant_key", "order_id", "order_placed_at", "kpt_duration_minutes").distinct().collect():
        orders[ids[key]].append((at, at + dt.timedelta(seconds=float(minutes * 60))))
    expected = {}
    for restaurant, spans in orders.items():
        for at, _ in sorted(spans):
            load = sum(a <= at < b for a, b in spans)
            if load > expected.get((restaurant, at.date()), (0, None))[0]:
                expected[restaurant, at.date()] = (load, at)
    found = Q.kitchen_load_peaks(spark, folder).collect()
    assert {(r.restaurant_id, r.order_date): (r.peak_orders, r.peak_at) for r in found} == expected
    assert len(found) == len(expected)


def test_load_goes_on_past_midnight(spark):
    rows = [(1, "a", "2025-03-01 23:50:00", 20.5), (1, "b", "2025-03-02 00:10:00", 5.0), (1, "c", "2025-03-02 00:10:30", 5.0)]
    fact = spark.createDataFrame(rows, "restaurant_key long, order_id string, at string, m double").select(
        "restaurant_key", "order_id", F.col("at").cast("timestamp_ntz").alias("order_placed_at"), F.col("m").cast("decimal(10,2)").alias("kpt_duration_minutes")
    )
    names = spark.createDataFrame([(1, "")], "restaurant_key long, restaurant_id string")
    found = {r.order_date.day: (r.peak_orders, r.peak_at) for r in reports.kitchen_load_peaks(fact, names).collect()}
    assert found == {1: (1, dt.datetime(2025, 3, 1, 23, 50)), 2: (2, dt.datetime(2025, 3, 2, 0, 10))}


def test_dishes_ordered_together(spark, folder):
    single, both, total = Counter(), Counter(), 0
    for (items,) in build(spark, folder).fact.select("items_in_order").collect():
        entries = (re.fullmatch(r"(?s)([0-9]+) x (.*)", e) for e in (items or "").split(", "))
        dishes = sorted({m[2].strip() for m in entries if m})
        total += bool(dishes)
        single.update(dishes)
        both.update(combinations(dishes, 2))
    found = Q.dishes_ordered_together(spark, folder).collect()
    assert {(r.dish_a, r.dish_b): r.order_count for r in found} == both
    assert len(found) == len(both)
    for r in found:
        assert r.share_of_a == pytest.approx(r.order_count / single[r.dish_a])
        assert r.share_of_b == pytest.approx(r.order_count / single[r.dish_b])
        assert r.lift == pytest.approx(r.order_count * total / single[r.dish_a] / single[r.dish_b])


def test_restaurant_history(spark):
    rows = [("1", "A", None, "x", 1), ("1", "A", None, "x", 2), ("1", "a", None, "x", 4), ("1", "A", None, "x", 5), ("", "B", "s", None, 3), (None, "C", "s", "x", 3)]
    stg = spark.createDataFrame(
        [(*r[:4], dt.date(2025, 3, r[4])) for r in rows], "restaurant_id string, restaurant_name string, subzone string, city string, load_date date"
    )
    found = warehouse.restaurant_history(stg).orderBy("restaurant_id", "version").collect()
    assert [(r.restaurant_id, r.version, r.restaurant_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("", 1, "B", 3, None),
        ("1", 1, "A", 1, 4),
        ("1", 2, "a", 4, 5),
        ("1", 3, "A", 5, None),
    ]


def test_load_report_agrees_with_what_was_loaded(spark):
    folder = data_dir("sf0.01")  # small folders have no rejected file
    built, report = build(spark, folder), Q.staging_load_report(spark, folder).collect()
    assert len({r.path for r in report}) == len(report) > 0
    assert {r.status for r in report} == {"loaded", "rejected"}
    for r in report:
        assert r.staged_rows == (r.data_lines if r.status == "loaded" else 0)
        assert r.fact_rows <= r.staged_rows
        assert r.status == "loaded" or r.missing_headers or r.bad_cells
    landed = built.staging.join(spark.createDataFrame([(r.path,) for r in report], "source_file_name string"), "source_file_name")
    assert sum(r.staged_rows for r in report) == landed.count()
