"""Column specification of the order feed, the staging table and the warehouse.

One list drives parsing, length checks and table definitions, so a column is
declared once.  Each feed column has the header text it carries in a CSV
file, its snake-case name, its staging type, its maximum length in
characters (None when unbounded) and its cleaning rule:

* ``keep``      text passes through exactly as written, ``''`` included
* ``optional``  exactly ``''`` becomes NULL, everything else is kept
* ``amount``    money or minutes: blank to NULL, commas removed, decimal
* ``distance``  kilometres: ``<...`` is 0.5, ``km`` removed, decimal
* ``timestamp`` ``hh:mm AM, Month dd yyyy`` to a zone-free timestamp
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedColumn:
    header: str
    name: str
    dtype: T.DataType
    max_len: int | None
    rule: str


D12 = T.DecimalType(12, 2)
D10 = T.DecimalType(10, 2)
D3 = T.DecimalType(3, 2)
S = T.StringType()

# The 29 feed columns in their standard header order, with the staging
# type, the maximum text length and the cleaning rule of each.
FEED_COLUMNS: list[FeedColumn] = [
    FeedColumn("Restaurant ID", "restaurant_id", S, 50, "keep"),
    FeedColumn("Restaurant name", "restaurant_name", S, 255, "keep"),
    FeedColumn("Subzone", "subzone", S, 255, "keep"),
    FeedColumn("City", "city", S, 100, "keep"),
    FeedColumn("Order ID", "order_id", S, 50, "keep"),
    FeedColumn("Order Placed At", "order_placed_at", T.TimestampNTZType(), None, "timestamp"),
    FeedColumn("Order Status", "order_status", S, 50, "keep"),
    FeedColumn("Delivery", "delivery", S, 50, "keep"),
    FeedColumn("Distance", "distance", D10, None, "distance"),
    FeedColumn("Items in order", "items_in_order", S, None, "keep"),
    FeedColumn("Instructions", "instructions", S, None, "optional"),
    FeedColumn("Discount construct", "discount_construct", S, 255, "optional"),
    FeedColumn("Bill subtotal", "bill_subtotal", D12, None, "amount"),
    FeedColumn("Packaging charges", "packaging_charges", D12, None, "amount"),
    FeedColumn("Restaurant discount (Promo)", "restaurant_discount_promo", D12, None, "amount"),
    FeedColumn(
        "Restaurant discount (Flat offs, Freebies & others)",
        "restaurant_discount_flat_offs_freebies_others",
        D12,
        None,
        "amount",
    ),
    FeedColumn("Gold discount", "gold_discount", D12, None, "amount"),
    FeedColumn("Brand pack discount", "brand_pack_discount", D12, None, "amount"),
    FeedColumn("Total", "total", D12, None, "amount"),
    FeedColumn("Rating", "rating", D3, None, "amount"),
    FeedColumn("Review", "review", S, None, "optional"),
    FeedColumn("Cancellation / Rejection reason", "cancellation_rejection_reason", S, 500, "optional"),
    FeedColumn("Restaurant compensation (Cancellation)", "restaurant_compensation_cancellation", D12, None, "amount"),
    FeedColumn("Restaurant penalty (Rejection)", "restaurant_penalty_rejection", D12, None, "amount"),
    FeedColumn("KPT duration (minutes)", "kpt_duration_minutes", D10, None, "amount"),
    FeedColumn("Rider wait time (minutes)", "rider_wait_time_minutes", D10, None, "amount"),
    FeedColumn("Order Ready Marked", "order_ready_marked", S, 100, "optional"),
    FeedColumn("Customer complaint tag", "customer_complaint_tag", S, 255, "optional"),
    FeedColumn("Customer ID", "customer_id", S, 255, "keep"),
]

FEED_NAMES = [c.name for c in FEED_COLUMNS]
FEED_HEADERS = [c.header for c in FEED_COLUMNS]
HEADER_TO_NAME = {c.header: c.name for c in FEED_COLUMNS}
BY_NAME = {c.name: c for c in FEED_COLUMNS}

KEEP_COLUMNS = [c.name for c in FEED_COLUMNS if c.rule == "keep"]
OPTIONAL_COLUMNS = [c.name for c in FEED_COLUMNS if c.rule == "optional"]
AMOUNT_COLUMNS = [c.name for c in FEED_COLUMNS if c.rule == "amount"]

# Maximum length of the lineage column holding the landed file's path.
SOURCE_FILE_MAX_LEN = 255
LENGTH_LIMITS = {c.name: c.max_len for c in FEED_COLUMNS if c.max_len is not None}

LINEAGE_FIELDS = [
    T.StructField("source_file_name", S),
    T.StructField("load_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
]

STAGING_SCHEMA = T.StructType([T.StructField(c.name, c.dtype) for c in FEED_COLUMNS] + LINEAGE_FIELDS)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
# The parsed columns that describe an order, without the lineage columns.
CONTENT_COLUMNS = FEED_NAMES

DIM_RESTAURANT_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_key", T.LongType(), False),
        T.StructField("restaurant_id", S, False),
        T.StructField("restaurant_name", S),
        T.StructField("subzone", S),
        T.StructField("city", S),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType(), False),
        T.StructField("customer_id", S, False),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FACT_COLUMNS = [
    "order_key",
    "order_id",
    "restaurant_key",
    "customer_key",
    "order_placed_at",
    "order_date",
    "order_hour",
    "order_status",
    "delivery_partner",
    "distance_km",
    "items_in_order",
    "discount_construct",
    "bill_subtotal",
    "packaging_charges",
    "restaurant_discount_promo",
    "restaurant_discount_flat_offs_freebies_others",
    "gold_discount",
    "brand_pack_discount",
    "total_amount",
    "rating",
    "kpt_duration_minutes",
    "rider_wait_time_minutes",
    "order_ready_marked",
    "customer_complaint_tag",
    "source_file_name",
    "load_date",
    "loaded_at",
]
# Types of the fact columns that staging doesn't have under the same name.
_FACT_TYPES = {
    "order_key": T.LongType(),
    "restaurant_key": T.LongType(),
    "customer_key": T.LongType(),
    "order_date": T.DateType(),
    "order_hour": T.IntegerType(),
    "delivery_partner": S,
    "distance_km": D10,
    "total_amount": D12,
}
FACT_SCHEMA = T.StructType(
    [T.StructField(name, _FACT_TYPES.get(name) or STAGING_SCHEMA[name].dataType) for name in FACT_COLUMNS]
)

# Where landed feed files live, relative to the landing root.
LANDING_PREFIX = "raw/food_delivery/orders"
