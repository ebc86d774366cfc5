"""Dimensions and marts under a collation that ignores case and trailing spaces.  All orders are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.conftest import data_dir
from tiffin.operators import collation
from tiffin.operators import staging as stg_ops
from tiffin.plans import queries as Q

COLUMNS = "restaurant_id string, restaurant_name string, customer_id string, order_status string, delivery string, order_placed_at timestamp_ntz, total decimal(12,2)"
NOON = dt.datetime(2025, 3, 1, 12)


def made(spark, *rows: tuple):
    return stg_ops.conform_to_staging(spark.createDataFrame([(*row, NOON, Decimal(row_total)) for row_total, row in enumerate(rows)], COLUMNS))


def test_equal_spellings_are_one(spark):
    stg = made(
        spark,
        ("r1", "apple pie", "C", "Delivered", "Own"),
        ("R1 ", "Banana", "c  ", "delivered ", "OWN "),
        ("r1", "BANANA ", "ç", "DELIVERED", "own"),
        ("é", "cherry", "", "Rejected", None),
        ("É", None, " ", None, "Partner"),
        ("e", "Zoo", None, "Delivered", "Own"),
    )
    found = {name: {tuple(r) for r in rows.collect()} for name, rows in collation.builds(stg, True).items()}
    assert found["dim_restaurant"] == {("R1 ", "BANANA ", None, None), ("É", "cherry", None, None), ("e", "Zoo", None, None)}
    assert found["dim_customer"] == {("C",), ("ç",), ("",)}
    assert {row[-2:] for row in found["daily_orders"]} == {(3, 1)}
    assert {row[2:4] for row in found["delivery_sla"]} == {("OWN ", 3), (None, 1), ("Partner", 1)}
    assert {(row[0], row[4]) for row in found["restaurant_performance"]} == {("R1 ", 3), ("É", 2)}
    differences = {name: tuple(counts) for name, *counts in collation.collation_differences(stg).collect()}
    assert differences == {
        "dim_restaurant": (5, 3, 4, 2),
        "dim_customer": (5, 3, 2, 0),
        "daily_orders": (1, 1, 1, 1),
        "hourly_demand": (1, 1, 0, 0),
        "restaurant_performance": (4, 2, 4, 2),
        "delivery_sla": (5, 3, 3, 1),
    }


def test_no_rows(spark):
    counts = collation.collation_differences(made(spark, ("r", "n", "c", "s", "d")).limit(0)).collect()
    assert {tuple(row)[1:] for row in counts} == {(0, 0, 0, 0)}


def test_laws_on_all_staging_rows(spark):
    found = {row.table_name: row for row in Q.collation_differences(spark, data_dir("sf0.001")).collect()}
    assert len(found) == 6 and found["hourly_demand"].only_exact == found["hourly_demand"].only_source == 0
    for row in found.values():
        assert row.exact_rows - row.only_exact == row.source_rows - row.only_source and row.source_rows <= row.exact_rows
