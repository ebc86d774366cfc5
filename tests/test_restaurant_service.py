"""Unusual days, customers after rejected orders, and fair waits, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiffin.operators import reports
from tiffin.plans.warehouse_build import build

FACT = (
    "restaurant_key long, customer_key long, order_id string, order_placed_at timestamp_ntz, order_status string, "
    "total_amount decimal(12,2), order_hour int, delivery_partner string, distance_km decimal(10,2), rider_wait_time_minutes decimal(10,2)"
)
COLUMNS = [field.split()[0] for field in FACT.split(", ")]


def made_up(spark):
    """Invented orders: steady restaurants with a rush and an outage, and customers who order often."""
    rng = np.random.default_rng(5)
    rows, start = [], dt.datetime(2025, 3, 1, 10)
    for day in range(60):
        for restaurant, usual in ((1, 12), (2, 3), (3, 1)):
            count = {(1, 40): 0, (1, 45): 60, (2, 50): 20}.get((restaurant, day), usual if day > 5 * restaurant else 0)
            for i in range(count):
                at = start + dt.timedelta(days=day, minutes=int(rng.integers(0, 600)))
                status = str(rng.choice(["Rejected", "Delivered", "rejected"]))
                hour, mode = at.hour, [None, "", "Fleet"][rng.integers(3)]
                rows.append((restaurant, int(rng.integers(1, 6)), f"{day}-{i % 50}", at, status, None, hour, mode, None, None))
    frame = spark.createDataFrame(rows, FACT)
    spread = F.xxhash64("order_id", "order_placed_at", "restaurant_key")
    return frame.withColumns(
        {
            "total_amount": F.when(spread % 7 != 0, F.pmod(spread, F.lit(900))).cast("decimal(12,2)"),
            "distance_km": F.when(spread % 5 != 0, F.pmod(spread, F.lit(4))).cast("decimal(10,2)"),
            "rider_wait_time_minutes": F.when(spread % 11 != 0, F.pmod(spread, F.lit(25)) + F.col("order_hour")).cast("decimal(10,2)"),
        }
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made up"])
def warehouse(spark, request):
    """Fact rows, some of them twice, and the ids of restaurants and customers."""
    if request.param != "made up":
        built = build(spark, data_dir(request.param))
        return built.fact.select(*COLUMNS), built.dim_restaurant, built.dim_customer
    fact = made_up(spark)
    restaurants = spark.createDataFrame([(1, "a"), (2, ""), (3, "c")], "restaurant_key long, restaurant_id string")
    customers = spark.createDataFrame([(1, ""), (2, "  "), (3, "x"), (4, "y"), (5, "z")], "customer_key long, customer_id string")
    return fact.unionByName(fact.where("customer_key = 3")).checkpoint(), restaurants, customers


def test_unusual_demand_days(warehouse):
    fact, restaurants, _ = warehouse
    ids = dict(restaurants.select("restaurant_key", "restaurant_id").collect())
    orders = fact.where("order_placed_at is not null").select("restaurant_key", "order_id", "order_placed_at").distinct().collect()
    counts = defaultdict(Counter)
    for key, _, at in orders:
        counts[ids[key]][at.date()] += 1
    last, expected = max(at.date() for _, _, at in orders), {}
    for restaurant, daily in counts.items():
        day = min(daily) + dt.timedelta(days=28)
        while day <= last:
            usual = median(daily[day - dt.timedelta(days=7 * i)] for i in range(1, 5))
            if (daily[day] - usual) ** 2 > 9 * max(usual, 1):
                expected[restaurant, day] = (daily[day], usual)
            day += dt.timedelta(days=1)
    found = reports.unusual_demand_days(fact, restaurants).collect()
    assert {(r.restaurant_id, r.order_date): (r.order_count, float(r.usual_orders)) for r in found} == expected
    assert len(found) == len(expected)


def test_rejected_order_followup(warehouse):
    fact, restaurants, customers = warehouse
    ids, names = dict(restaurants.select("restaurant_key", "restaurant_id").collect()), dict(customers.select("customer_key", "customer_id").collect())
    orders = defaultdict(list)
    for r in fact.where("order_placed_at is not null").collect():
        if names[r.customer_key].strip(" "):
            orders[r.restaurant_key, r.customer_key, r.order_id, r.order_placed_at].append((r.order_status, r.total_amount))
    accepted = defaultdict(list)
    for (restaurant, customer, _, at), rows in orders.items():
        if all(status != "Rejected" for status, _ in rows):
            accepted[customer].append((restaurant, at))
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (restaurant, customer, _, at), rows in orders.items():
        if any(status == "Rejected" for status, _ in rows):
            after = {r for r, t in accepted[customer] if at < t <= at + dt.timedelta(minutes=120)}
            outcome = 1 if restaurant in after else 2 if after else 3
            expected[ids[restaurant]][0] += 1
            expected[ids[restaurant]][outcome] += 1
            if outcome > 1:
                expected[ids[restaurant]][4] += max((a for _, a in rows if a is not None), default=0)
    found = reports.rejected_order_followup(fact, restaurants, customers).collect()
    assert {r[0]: list(r[1:]) for r in found} == dict(expected)
    assert len(found) == len(expected)
