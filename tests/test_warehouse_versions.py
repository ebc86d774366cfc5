"""What becomes of warehouse rows and keys over several updates.  All orders are made up for these tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tiffin import schema as S
from tiffin.operators import staging as stg_ops
from tiffin.plans import pipeline
from tiffin.plans import warehouse_versions as versions
from tiffin.plans.warehouse_build import IntegrityError

CLOCKS = [dt.datetime(2025, 6, day) for day in range(1, 9)]


@pytest.fixture
def made(spark, tmp_path):
    """An empty staging table, and functions that replace a load date and update the warehouse."""

    class Made:
        db = f"made_{uuid.uuid4().hex[:8]}"
        home = str(tmp_path / "tables")
        clocks = iter(CLOCKS)

        def load(self, day: int, *orders: tuple[str, str, str, str]) -> None:
            rows = spark.createDataFrame(orders, "order_id string, restaurant_id string, restaurant_name string, customer_id string")
            date = dt.date(2025, 3, day)
            typed = rows.withColumns({"load_date": F.lit(date), "loaded_at": F.lit(dt.datetime.now())})
            pipeline.replace_partition(spark, stg_ops.conform_to_staging(typed), date, f"{self.db}.{pipeline.STAGING_TABLE}")

        def update(self, job=versions.update_warehouse) -> dict[str, int]:
            return dict(map(tuple, job(spark, self.home, next(self.clocks), self.db, self.db).collect()))

        def rows(self, name: str, *columns: str) -> set[tuple]:
            found = spark.table(f"{self.db}.{name}").select(*columns).collect()
            assert len(set(found)) == len(found)
            return set(map(tuple, found))

        def run(self) -> str:
            return spark.table(f"{self.db}.published").first()["run"]

    made = Made()
    pipeline.create_staging_table(spark, made.home, made.db)
    return made


FACT = ["order_key", "order_id", "restaurant_key", "customer_key", "loaded_at"]


def test_update_rewrites_only_changed_dates(made):
    made.load(1, ("1", "r1", "Old name", "c1"), ("2", "r2", "Two", "c1"), ("2", "r2", "Two", "c1"), ("x", None, None, "c1"))
    made.load(2, ("3", "r1", "Newer name", "c2"))
    made.load(3, ("4", "r3", "Three", "c3"))
    assert made.update() == {"dim_restaurant": 3, "dim_customer": 3, "fact_orders": 5}
    first, restaurants = made.rows("fact_orders", *FACT), made.rows("dim_restaurant", "restaurant_key", "restaurant_id", "restaurant_name")
    assert restaurants == {(1, "r1", "Old name"), (2, "r2", "Two"), (3, "r3", "Three")}

    run = made.run()
    made.load(1, ("2", "r2", "Two", "c1"), ("1", "r1", "Old name", "c1"), ("x", None, None, "c1"), ("2", "r2", "Two", "c1"))
    made.update()
    assert made.run() == run  # the same rows, in other files and another order

    made.load(1, ("1", "r1", "A name", "c1"))
    made.load(3)
    made.load(4, ("5", "r0", "Zero", "c0"), ("6", "r3", None, ""))
    assert made.update() == {"dim_restaurant": 4, "dim_customer": 5, "fact_orders": 4}
    second = made.rows("fact_orders", *FACT)
    assert {row for row in first if row[1] == "3"} == {row for row in second if row[4] == CLOCKS[0]}
    assert {(row[1], row[2], row[3], row[4]) for row in second if row[1] != "3"} == {
        ("1", 1, 1, CLOCKS[2]), ("5", 4, 5, CLOCKS[2]), ("6", 3, 4, CLOCKS[2])
    }
    assert not {row[0] for row in first} & {row[0] for row in second if row[4] == CLOCKS[2]}
    assert made.rows("dim_restaurant", "restaurant_key", "restaurant_id", "restaurant_name", "created_at") == {
        (1, "r1", "Newer name", CLOCKS[0]), (2, "r2", "Two", CLOCKS[0]), (3, "r3", None, CLOCKS[0]), (4, "r0", "Zero", CLOCKS[2])
    }


def test_update_after_a_full_refresh_and_a_failure(made, monkeypatch):
    made.load(1, ("1", "r1", "One", "c1"))
    made.load(2, ("2", "r2", "Two", "c2"))
    made.update(versions.refresh_warehouse)
    before, run = made.rows("fact_orders", *FACT), made.run()
    made.load(2, ("3", "r3", "Three", "c3"))
    right = versions.wh.fact_orders
    monkeypatch.setattr(versions.wh, "fact_orders", lambda *given: right(*given).withColumn("restaurant_key", F.lit(99).cast("long")))
    with pytest.raises(IntegrityError):
        made.update()
    assert (made.rows("fact_orders", *FACT), made.run()) == (before, run)
    assert made.rows("dim_restaurant", "restaurant_id") == {("r1",), ("r2",)}
    monkeypatch.undo()
    made.update()
    after = made.rows("fact_orders", *FACT)
    assert {row for row in after if row[1] == "1"} == {row for row in before if row[1] == "1"}
    assert {row[1:4] for row in after if row[1] != "1"} == {("3", 3, 3)}


def existing(spark, made) -> None:
    rows = [(7, "r7", "Seven", None, "Here", CLOCKS[0]), (9, "r1", "Old", "Old", "Old", CLOCKS[0])]
    table = spark.createDataFrame(rows, S.DIM_RESTAURANT_SCHEMA)
    table.write.option("path", f"{made.home}/plain").saveAsTable(f"{made.db}.dim_restaurant")


def test_existing_tables_keep_rows_and_take_updates(spark, made, monkeypatch):
    existing(spark, made)
    run, stops = spark.sql, iter([True, False])

    def stopping(statement: str):
        if statement.startswith("CREATE VIEW IF NOT EXISTS") and "dim_restaurant" in statement and next(stops):
            raise KeyboardInterrupt
        return run(statement)

    monkeypatch.setattr(spark, "sql", stopping)
    with pytest.raises(KeyboardInterrupt):
        versions.create_warehouse_tables(spark, made.home, made.db)
    found = versions.create_warehouse_tables(spark, made.home, made.db).collect()
    monkeypatch.undo()
    assert found == versions.create_warehouse_tables(spark, made.home, made.db).collect()
    assert {(r.table_name, r.row_count) for r in found} == {("dim_restaurant", 2), ("dim_customer", 0), ("fact_orders", 0)}
    assert [(r.position, r.column_name, r.data_type) for r in found if r.table_name == "dim_customer"] == [
        (1, "customer_key", "bigint"), (2, "customer_id", "string"), (3, "created_at", "timestamp_ntz")
    ]
    made.load(1, ("1", "r1", "One", "c1"), ("2", "r2", "Two", "c2"))
    made.update()
    assert made.rows("dim_restaurant", "restaurant_key", "restaurant_id", "restaurant_name") == {(7, "r7", "Seven"), (9, "r1", "One"), (10, "r2", "Two")}
    assert {row[1:3] for row in made.rows("fact_orders", *FACT)} == {("1", 9), ("2", 10)}


def test_dimensions_merge_in_place(spark, made):
    existing(spark, made)
    versions.create_warehouse_tables(spark, made.home, made.db)
    new = spark.createDataFrame([("r1", "One", "Sub", "City"), ("r10", "Ten", None, None), ("", "Blank", None, None)], "restaurant_id string, restaurant_name string, subzone string, city string")
    merged = versions.merge_dimension(spark, "dim_restaurant", new, CLOCKS[1], made.db).collect()
    assert sorted((r.restaurant_key, r.restaurant_id, r.restaurant_name, r.created_at) for r in merged) == [
        (7, "r7", "Seven", CLOCKS[0]), (9, "r1", "One", CLOCKS[0]), (10, "", "Blank", CLOCKS[1]), (11, "r10", "Ten", CLOCKS[1])
    ]
    run = made.run()
    again = versions.merge_dimension(spark, "dim_restaurant", new, CLOCKS[2], made.db).collect()
    assert (sorted(again), made.run()) == (sorted(merged), run)
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    versions.merge_dimension(spark, "dim_customer", customers, CLOCKS[3], made.db)
    assert made.rows("dim_customer", "customer_key", "customer_id") == {(1, "c1")}
    assert len(made.rows("dim_restaurant", "restaurant_key")) == 4
