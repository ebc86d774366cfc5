"""Build staging, dimensions and the order fact once, as written tables.

The reports and marts read the warehouse the way a BI tool does: from
tables that a refresh wrote.  ``build`` stands for the refresh of a data set
folder and a run clock.  Each of its tables (staging by load date, both
dimensions, the fact) is written when it is first asked for, under a new run
folder in the shared checkpoint location, so that a report on staging doesn't wait for
the fact.  A build is reused for later calls with the same folder and clock in the
same application.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tiffin import schema as S
from tiffin.operators import staging as stg_ops
from tiffin.operators import warehouse as wh
from tiffin.session import configure, new_run_dir
from tiffin.sources import tables

# The run clock of report queries: stamped into loaded_at and created_at so
# that reruns give identical rows.  It is the day after the last load date
# of the current data.
DEFAULT_RUN_CLOCK = dt.datetime(2025, 6, 1, 0, 0, 0)


@dataclass
class Warehouse:
    """DataFrames over the written tables of one refresh."""

    spark: SparkSession
    folder: str
    clock: dt.datetime
    location: str

    @cached_property
    def staging(self) -> DataFrame:
        return staging_frame(self.spark, self.folder, self.clock, f"{self.location}/parsed_lines").select(*S.STAGING_COLUMNS)

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return _write_read(wh.dim_restaurant(self.staging, self.clock), f"{self.location}/dim_restaurant", S.DIM_RESTAURANT_SCHEMA.names)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return _write_read(wh.dim_customer(self.staging, self.clock), f"{self.location}/dim_customer", S.DIM_CUSTOMER_SCHEMA.names)

    @cached_property
    def fact(self) -> DataFrame:
        rows = wh.fact_orders(self.staging, self.dim_restaurant, self.dim_customer, self.clock)
        return _write_read(rows, f"{self.location}/fact_orders", S.FACT_COLUMNS)


_BUILDS: dict[tuple[str, str, dt.datetime], Warehouse] = {}


class IntegrityError(RuntimeError):
    """Raised when a rebuilt warehouse breaks a key, not-null or reference rule."""


def staging_frame(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_RUN_CLOCK, stage_dir: str | None = None
) -> DataFrame:
    """The staging table after loading every landed date; given ``stage_dir``, its lines are parsed once and written there."""
    configure(spark)
    return stg_ops.staging_all_dates(
        tables.feed_files(spark, folder),
        tables.order_feed(spark, folder),
        tables.staging_legacy(spark, folder),
        clock,
        stage_dir,
    )


def _write_read(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*columns)


def assert_integrity(fact: DataFrame, dim_r: DataFrame, dim_c: DataFrame) -> None:
    """Raise ``IntegrityError`` when any key, not-null or reference rule is broken."""
    violations = wh.integrity_check(fact, dim_r, dim_c).filter("violations > 0").collect()
    if violations:
        raise IntegrityError(", ".join(f"{r.constraint_name}={r.violations}" for r in violations))


def build(
    spark: SparkSession,
    folder: str,
    clock: dt.datetime = DEFAULT_RUN_CLOCK,
    reuse: bool = True,
    check: bool = False,
) -> Warehouse:
    """Staging, dimensions and fact of a data set folder, each built on first use.

    Reports read these tables as built, so a broken rule (say, a fact row
    without an order id) shows up in ``integrity_check`` rather than hiding
    every report; ``check=True`` makes the build fail instead, as a
    publishing refresh must.
    """
    configure(spark)
    key = (spark.sparkContext.applicationId, folder, clock)
    if reuse and key in _BUILDS and not check:
        return _BUILDS[key]
    built = Warehouse(spark, folder, clock, new_run_dir(spark, "warehouse"))
    if check:
        assert_integrity(built.fact, built.dim_restaurant, built.dim_customer)
    _BUILDS[key] = built
    return built
