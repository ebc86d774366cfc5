"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once per row.

    Spark may otherwise put the expression of a column into a lambda function
    that uses it, which computes it again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def each(count: Column, value: Callable[[Column], Column]) -> Column:
    """The array value(1), value(2), ... value(count); null if count is below 1."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), value))


def identity() -> Column:
    """What tells documents apart: doc_id, nulls included, and the text.

    Rows that agree in both are one document.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def chosen_once(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``documents`` whose identity is in ``chosen``, one row for each, with its further columns.

    ``chosen`` has a row per identity: id, n (its number of rows in documents)
    and any columns to add.  Only repeated rows are compared with each other.
    """
    found = documents.select(identity().alias("id"), F.struct(*(f"`{c}`" for c in documents.columns)).alias("row")).join(chosen, "id")
    once = found.where("n = 1").unionByName(found.where("n > 1").dropDuplicates(["id"]))
    return once.select("row.*", *(c for c in chosen.columns if c not in ("id", "n")))
