"""Results that must not depend on how rows are stored, and counts worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiffin.operators import quality, staging, warehouse
from tiffin.plans.warehouse_build import build


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_quality_counts(spark):
    schema = (
        "order_id string, restaurant_id string, customer_id string, order_placed_at timestamp_ntz, "
        "total decimal(12,2), bill_subtotal decimal(12,2), distance decimal(10,2), rating decimal(3,2)"
    )
    d = Decimal
    made = spark.createDataFrame(
        [
            ("1", "r", "", None, d(-1), d(0), d(1), d(5)),
            ("", "r", "c", None, d(0), d(-2), None, d("5.01")),
            (None, "", None, None, None, d(-3), d(-1), d("-0.1")),
        ],
        schema,
    )
    assert tuple(quality.null_critical_fields(made).first()) == (2, 1, 2, 3)
    assert tuple(quality.numeric_ranges(made).first()) == (1, 2, 1, 2)


def test_audit_sample_does_not_depend_on_storage(spark):
    stg = build(spark, data_dir("sf0.001")).staging
    assert rows(staging.sample_for_audit(stg)) == rows(staging.sample_for_audit(stg.repartition(3)))
    repeated = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(20_000))).alias("i")).select(F.lit("same").alias("x"))
    assert 140 <= staging.sample_for_audit(repeated).count() <= 260


def test_row_keys_do_not_depend_on_settings(spark):
    made = spark.range(500).select((F.col("id") % 300).cast("string").alias("x"), F.lit(None).cast("int").alias("y"))
    before = rows(warehouse.row_keys(made, "key"))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert rows(warehouse.row_keys(made.repartition(3), "key")) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r[2] for r in before) == list(range(1, 501))


def test_integrity_check_counts_planted_violations(spark):
    restaurants = spark.createDataFrame([(1, "a"), (1, "b"), (None, None)], "restaurant_key long, restaurant_id string")
    customers = spark.createDataFrame([(1, "c"), (2, None)], "customer_key long, customer_id string")
    fact = spark.createDataFrame(
        [(1, "x", 1, 1), (2, None, 7, 1), (2, "y", 7, None), (None, "", None, 9)],
        "order_key long, order_id string, restaurant_key long, customer_key long",
    )
    found = {r.constraint_name: r.violations for r in warehouse.integrity_check(fact, restaurants, customers).collect()}
    assert found == {
        "pk_dim_restaurant": 3,
        "pk_dim_customer": 0,
        "pk_fact_orders": 3,
        "nn_dim_restaurant_restaurant_id": 1,
        "nn_dim_customer_customer_id": 1,
        "nn_fact_orders_order_id": 1,
        "nn_fact_orders_restaurant_key": 1,
        "nn_fact_orders_customer_key": 1,
        "fk_fact_orders_restaurant": 3,
        "fk_fact_orders_customer": 2,
    }
