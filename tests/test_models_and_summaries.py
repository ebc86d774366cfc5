"""Held-out accuracy of the models, and the summaries against brute force."""

from __future__ import annotations

import datetime as dt
import math
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiffin.plans import queries as Q
from tiffin.plans.warehouse_build import build

FOLDER = "sf0.01"


def test_approx_distinct_customers_within_tolerance(spark):
    folder = data_dir(FOLDER)
    fact = build(spark, folder).fact
    exact = fact.groupBy(F.col("order_date").alias("d")).agg(F.count_distinct("customer_key").alias("n"), F.count("*").alias("rows"))
    approx = Q.approx_distinct_customers_daily(spark, folder)
    got = approx.join(exact, approx.order_date.eqNullSafe(exact.d))
    for r in got.collect():
        assert abs(r.approx_customers - r.n) <= 0.05 * r.n
        assert r.exact_rows == r.rows


def test_approx_wait_percentiles_rank_window(spark):
    folder = data_dir(FOLDER)
    fact = build(spark, folder).fact
    waits = {}
    for r in fact.filter(F.col("rider_wait_time_minutes").isNotNull()).select("order_date", "delivery_partner", "rider_wait_time_minutes").collect():
        waits.setdefault((r[0], r[1]), []).append(float(r[2]))
    for r in Q.approx_wait_percentiles(spark, folder).collect():
        values = sorted(waits[(r.order_date, r.delivery_partner)])
        n = len(values)
        assert r.wait_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= slack + 1e-9 for k in ranks), (q, v, n)


def test_top_restaurants(spark):
    folder = data_dir(FOLDER)
    w = build(spark, folder)
    counts = w.fact.groupBy("restaurant_key").count().join(w.dim_restaurant, "restaurant_key")
    total = w.fact.count()
    got = {r.restaurant_id: r.approx_orders for r in Q.approx_top_restaurants(spark, folder).collect()}
    for r in counts.collect():
        share = r["count"] / total
        if share >= 0.01:
            assert abs(got[r.restaurant_id] - r["count"]) <= 0.005 * total
        if share < 0.005:
            assert r.restaurant_id not in got


def test_sample_is_reproducible_and_sized(spark):
    folder = data_dir(FOLDER)
    a = Q.sample_orders_for_audit(spark, folder)
    b = Q.sample_orders_for_audit(spark, folder)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sizes = {r.load_date: r["count"] for r in build(spark, folder).staging.groupBy("load_date").count().collect()}
    kept = {r.load_date: r["count"] for r in a.groupBy("load_date").count().collect()}
    for d, n in sizes.items():
        assert abs(kept.get(d, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
