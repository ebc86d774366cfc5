"""Readers for the input tables of a data set folder.

A data set folder holds one Parquet file or folder per table:

* ``order_feed``  one row per data line of an uploaded CSV feed file, with
  the 29 cells as written (NULL when the file lacks the cell)
* ``feed_files``  one row per upload: path, load date, header cells, BOM,
  line ending and upload time
* ``staging_legacy``  staging rows written by an older layout
* ``restaurant_dim_prior`` / ``customer_dim_prior``  dimensions of an
  earlier warehouse build
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    sep = "" if folder.endswith("/") else "/"
    return spark.read.parquet(f"{folder}{sep}{name}.parquet")


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def staging_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staging_legacy")


def restaurant_dim_prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "restaurant_dim_prior")


def customer_dim_prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_dim_prior")
