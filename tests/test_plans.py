"""Physical plans: no Python evaluation in report queries, no single-task
window over data rows, column pruning at the scan, and map-side partial
aggregation before shuffles."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tiffin.operators import feed, marts, reports, warehouse
from tiffin.plans import queries as Q
from tiffin.plans.warehouse_build import build
from tiffin.session import configure, dealt_out
from tiffin.sources import tables

FOLDER = "sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        Q.mart_daily_orders,
        Q.mart_delivery_sla,
        Q.mart_restaurant_performance,
        Q.kpi_summary,
        Q.dq_check_summary,
        Q.customer_order_sequence,
        Q.latest_order_versions,
        Q.wait_percentiles_by_partner,
        Q.dish_popularity,
    ],
    ids=lambda f: f.__name__,
)
def test_reports_stay_in_the_jvm(spark, query):
    plan = plan_of(query(spark, data_dir(FOLDER)))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_aggregates_are_partial_before_the_shuffle(spark):
    plan = plan_of(Q.mart_daily_orders(spark, data_dir(FOLDER)))
    assert "partial_sum" in plan and "partial_count" in plan


def test_no_single_partition_exchange_in_reports(spark):
    w = build(spark, data_dir(FOLDER))
    for df in (
        reports.customer_order_sequence(w.fact, w.dim_customer),
        reports.customer_cohort_retention(w.fact),
        marts.restaurant_performance(w.fact, w.dim_restaurant),
        marts.delivery_sla(w.fact),
    ):
        assert "SinglePartition" not in plan_of(df)


def test_parser_reads_only_needed_columns(spark):
    df = feed.parse_distance_km(tables.order_feed(spark, data_dir(FOLDER)))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "distance" in scan
    assert "customer_id" not in scan and "review" not in scan


def test_lines_are_only_dealt_out_if_few_tasks_read_them(spark, tmp_path):
    lines = tables.order_feed(spark, data_dir("sf0.001"))
    cores = spark.sparkContext.defaultParallelism
    lines.repartition(cores - 1).write.parquet(str(tmp_path / "many"))
    many = feed.parse_amounts(spark.read.parquet(str(tmp_path / "many")))
    assert "Exchange" not in plan_of(many)
    assert "Exchange" in plan_of(feed.parse_amounts(lines))


def test_restaurant_details_are_combined_before_any_sort(spark):
    staging = tables.staging_legacy(spark, data_dir(FOLDER))
    for details in (warehouse.largest_details(staging), warehouse.restaurant_days(staging)):
        steps = [line for line in plan_of(details).splitlines() if "Aggregate" in line or "Sort " in line]
        assert "HashAggregate" in steps[-1] and "partial_count" in steps[-1]  # the step next to the tables


def test_repeated_lines_are_shuffled_as_digests(spark):
    plan = plan_of(feed.exact_duplicate_feed_lines(tables.order_feed(spark, data_dir(FOLDER))))
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchange and "content" in exchange[0] and "review" not in exchange[0]


def test_reports_on_staging_do_not_build_the_fact(spark):
    w = build(spark, data_dir("sf0.001"), reuse=False)
    assert w.staging.count() > 0
    assert "fact_orders" not in os.listdir(w.location.removeprefix("file:"))
    assert w.fact.count() > 0
    assert "fact_orders" in os.listdir(w.location.removeprefix("file:"))


def test_only_customers_with_rejected_orders_are_followed(spark):
    w = build(spark, data_dir(FOLDER))
    assert "LeftSemi" in plan_of(reports.rejected_order_followup(w.fact, w.dim_restaurant, w.dim_customer))


def test_steps_too_long_for_the_jvm_to_compile_are_generated_in_pieces(spark):
    configure(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_light_work_takes_two_tasks_per_core(spark):
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        rows = spark.range(100)
        assert dealt_out(rows, "id", light=True).rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
        assert dealt_out(rows, "id").rdd.getNumPartitions() == 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
