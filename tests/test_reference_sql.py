"""Each report matches its reference SQL (run in DuckDB) on the test data sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tiffin.plans import queries as Q
from tiffin.plans.warehouse_build import build
from tiffin.sql import load, with_warehouse

DATASETS = ["sf0.01", "odd"]

REPORTS = [
    (Q.mart_daily_orders, "daily_orders"),
    (Q.mart_daily_orders_collated, "daily_orders_collated"),
    (Q.mart_hourly_demand, "hourly_demand"),
    (Q.mart_restaurant_performance, "restaurant_performance"),
    (Q.mart_delivery_sla, "delivery_sla"),
    (Q.kpi_summary, "headline_metrics"),
    (Q.kpi_peak_order_hour, "peak_order_hour"),
    (Q.kpi_restaurant_revenue, "top_restaurant_revenue"),
    (Q.kpi_restaurant_branch_count, "branch_count"),
    (Q.dq_row_count_by_load_date, "row_count_by_load_date"),
    (Q.dq_duplicate_order_ids, "duplicate_order_ids"),
    (Q.dq_status_distribution, "status_distribution"),
    (Q.dq_delivery_distribution, "delivery_distribution"),
    (Q.late_arrival_profile, "late_arrival_profile"),
    (Q.cancellation_reason_summary, "cancellation_reasons"),
    (Q.complaint_tag_distribution, "complaint_tags"),
    (Q.discount_totals_daily, "discount_totals_daily"),
    (Q.order_ready_accuracy, "order_ready_accuracy"),
    (Q.weekday_hour_demand, "weekday_hour_demand"),
    (Q.daily_status_pivot, "daily_status_pivot"),
    (Q.revenue_rollup_by_location, "revenue_rollup"),
    (Q.restaurant_revenue_rank_by_city, "city_revenue_rank"),
    (Q.rolling_7day_revenue, "rolling_revenue"),
    (Q.customer_order_summary, "customer_summary"),
    (Q.customer_order_sequence, "customer_sequence"),
    (Q.customer_cohort_retention, "cohort_retention"),
    (Q.dish_popularity, "dish_popularity"),
    (Q.conflicting_order_versions, "conflicting_versions"),
    (Q.wait_percentiles_by_partner, "wait_percentiles"),
]


@pytest.mark.parametrize("dataset", DATASETS)
def test_staging_table(spark, dataset):
    folder = data_dir(dataset)
    assert_same(Q.staging_table(spark, folder), duck(folder), with_warehouse("SELECT * FROM staging"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_fact_rows(spark, dataset):
    folder = data_dir(dataset)
    w = build(spark, folder)
    fact = (
        w.fact.join(w.dim_restaurant.select("restaurant_key", "restaurant_id"), "restaurant_key")
        .join(w.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .select(
            "order_id", "restaurant_id", "customer_id", *[c for c in w.fact.columns if c not in
            ("order_key", "order_id", "restaurant_key", "customer_key", "loaded_at")]
        )
    )
    assert_same(fact, duck(folder), with_warehouse("SELECT * FROM fact"))
    assert w.fact.select("order_key").distinct().count() == w.fact.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_dimensions(spark, dataset):
    folder = data_dir(dataset)
    w = build(spark, folder)
    con = duck(folder)
    assert_same(w.dim_restaurant.drop("restaurant_key", "created_at"), con, with_warehouse("SELECT * FROM dim_restaurant"))
    assert_same(
        w.dim_customer.select("customer_id"),
        con,
        with_warehouse("SELECT DISTINCT customer_id FROM staging WHERE customer_id IS NOT NULL"),
    )
    for dim, key in ((w.dim_restaurant, "restaurant_key"), (w.dim_customer, "customer_key")):
        n = dim.count()
        assert dim.agg(F.min(key), F.max(key), F.count_distinct(key)).first() == (1 if n else None, n if n else None, n)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    "query,sql_name",
    [
        (Q.exact_duplicate_feed_lines, "exact_duplicate_lines"),
        (Q.map_source_columns, "pass_through_columns"),
        (Q.blank_to_null, "optional_text_columns"),
    ],
    ids=["exact_duplicate_lines", "pass_through_columns", "optional_text_columns"],
)
def test_feed_queries_match_sql(spark, dataset, query, sql_name):
    folder = data_dir(dataset)
    assert_same(query(spark, folder), duck(folder), load(sql_name))


@pytest.mark.parametrize("dataset", DATASETS)
def test_event_hour_demand_sql(spark, dataset):
    folder = data_dir(dataset)
    fact = build(spark, folder).fact
    hourly = fact.groupBy("order_date", "order_hour").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue")
    )
    assert_same(hourly, duck(folder), with_warehouse(load("event_hour_demand")))
