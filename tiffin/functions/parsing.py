"""Parsers for feed cells, written as native Spark column expressions.

``parse_cells`` turns the text cells of feed lines into typed values plus
one ``bad`` flag per parsed column (true exactly when the cell holds text
that cannot be parsed); nothing raises, so one pass over a feed can both
load good rows and list every failing cell.  The work is split into a few
stacked projections so that each value is computed once:
Spark keeps a projection separate when merging it would repeat a costly
expression, and each stage stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import schema as S

# Characters stripped from both ends of a cell: the Unicode whitespace set
# (tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, space, next line, no-break space, Ogham space
# mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with at most one point, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What most amounts look like.
DIGITS_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# A plain decimal number with optional sign, for distances.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# hour:minute AM|PM, Month day year, after whitespace runs collapse to one space.
TIMESTAMP_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm], [A-Za-z]+ [0-9]{1,2} [0-9]{4}$"

# Full English month names, January to December.
MONTHS = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Exactly ``''`` becomes NULL; whitespace-only text is kept."""
    return F.nullif(c, F.lit(""))


def _amount_columns() -> list[str]:
    return list(S.AMOUNT_COLUMNS)


def _amount(cell: Column, dtype: T.DataType) -> Column:
    """The value of an amount; only cells other than plain digits are stripped and rid of commas first."""
    bare = F.replace(strip(cell), F.lit(","), F.lit(""))
    return (
        F.when(cell == "", F.lit(None))
        .when(cell.rlike(DIGITS_PATTERN), cell.try_cast(dtype))
        .when(bare.rlike(AMOUNT_PATTERN), bare.try_cast(dtype))
    )


def parse_cells(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Typed values and bad flags of the twelve amounts, distance and order time.

    Returns ``keep`` columns, then for each parsed column ``c`` its value as
    ``c`` and its flag as ``c__bad``.
    """
    amounts = _amount_columns()
    # Stage 1: collapse whitespace runs in the time and take it apart; the text of the distance.
    written_at = F.regexp_replace(strip(F.col("order_placed_at")), r"(?U)\s+", " ")
    stage1 = lines.select(
        *keep,
        *[F.col(c).alias(f"{c}__r") for c in (*amounts, "distance")],
        strip(F.replace(F.lower(strip(F.col("distance"))), F.lit("km"), F.lit(""))).alias("distance__t"),
        written_at.alias("order_placed_at__r"),
        F.split(written_at, "[ :]").alias("order_placed_at__parts"),
    )
    # Stage 2: values.
    hours, minutes, half, month_name, day, year = (F.get("order_placed_at__parts", F.lit(i)) for i in range(6))
    hour12, minute = hours.try_cast("int"), minutes.try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(month_name)).cast("int")
    hour24 = (hour12 % 12) + F.when(F.lower(half) == "pm,", F.lit(12)).otherwise(F.lit(0))
    time_ok = F.col("order_placed_at__r").rlike(TIMESTAMP_PATTERN) & hour12.between(1, 12) & minute.between(0, 59) & (month > 0)
    stamp = F.try_make_timestamp_ntz(year.try_cast("int"), month, day.try_cast("int"), hour24, minute, F.lit(0))
    d10 = T.DecimalType(10, 2)
    stage2 = stage1.select(
        *keep,
        *[_amount(F.col(f"{c}__r"), S.BY_NAME[c].dtype).alias(c) for c in amounts],
        F.when(F.col("distance__t").startswith("<"), F.lit(0.5).cast(d10))
        .when(F.col("distance__t").rlike(PLAIN_NUMBER_PATTERN), F.col("distance__t").try_cast(d10))
        .alias("distance"),
        F.when(time_ok, stamp).alias("order_placed_at"),
        *[F.col(f"{c}__r") for c in (*amounts, "distance", "order_placed_at")],
    )
    # Stage 3: a cell is bad when it holds text but no value came out.
    flags = [*amounts, "distance", "order_placed_at"]
    return stage2.select(
        *keep,
        *[F.col(c) for c in flags],
        *[F.coalesce(F.col(c).isNull() & (strip(F.col(f"{c}__r")) != ""), F.lit(False)).alias(f"{c}__bad") for c in flags],
    )


PARSED_COLUMNS = list(S.AMOUNT_COLUMNS) + ["distance", "order_placed_at"]


def char_length(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)
