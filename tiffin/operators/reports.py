"""Operational reports over staging and the order fact.

Each is a grouped aggregate or a window over a key that spreads well
(customer, date, restaurant); hot keys are handled by map-side partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import count_where, money_sum, percent, truncated_avg


def late_arrival_profile(stg: DataFrame) -> DataFrame:
    """Staging rows per load date by days between order date and load date."""
    lag = F.datediff(F.col("load_date"), F.to_date("order_placed_at")).cast("int")
    return stg.groupBy("load_date", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("row_count"))


def cancellation_reason_summary(stg: DataFrame) -> DataFrame:
    """Orders with a cancellation or rejection reason, by status and reason."""
    return (
        stg.filter(F.col("cancellation_rejection_reason").isNotNull())
        .groupBy("order_status", "cancellation_rejection_reason")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_sum("restaurant_compensation_cancellation").alias("compensation_total"),
            money_sum("restaurant_penalty_rejection").alias("penalty_total"),
        )
    )


def complaint_tag_distribution(fact: DataFrame) -> DataFrame:
    """Complaints per delivery partner and tag, with their average rider wait."""
    return (
        fact.filter(F.col("customer_complaint_tag").isNotNull())
        .groupBy("delivery_partner", "customer_complaint_tag")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            truncated_avg("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
        )
    )


DISCOUNT_COLUMNS = [
    "bill_subtotal",
    "packaging_charges",
    "restaurant_discount_promo",
    "restaurant_discount_flat_offs_freebies_others",
    "gold_discount",
    "brand_pack_discount",
    "total_amount",
]


def discount_totals_daily(fact: DataFrame) -> DataFrame:
    """Daily sums of subtotal, packaging, each discount kind and the total."""
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        *[money_sum(c).alias(c) for c in DISCOUNT_COLUMNS],
        count_where(F.col("discount_construct").isNotNull()).alias("discounted_orders"),
    )


def order_ready_accuracy(fact: DataFrame, dim_r: DataFrame) -> DataFrame:
    """Per restaurant: marked orders, missed marks and the missed share."""
    per_key = fact.groupBy("restaurant_key").agg(
        count_where(F.col("order_ready_marked").isNotNull()).alias("marked_orders"),
        count_where(F.col("order_ready_marked") == F.lit("Missed")).alias("missed_orders"),
    )
    return per_key.join(dim_r.select("restaurant_key", "restaurant_id"), "restaurant_key").select(
        "restaurant_id",
        "marked_orders",
        "missed_orders",
        percent(F.col("missed_orders"), F.col("marked_orders")).alias("missed_pct"),
    )


# One basket entry: a quantity, ' x ', then the dish name.
ITEM_PATTERN = r"(?s)^([0-9]+) x (.*)$"


def _basket() -> Column:
    """The entries of the items text as dish and quantity q.

    The text is split on ', ' and each entry read as '<quantity> x <name>';
    other entries are ignored.
    """
    entry = F.filter(F.split("items_in_order", ", "), lambda e: F.regexp_extract(e, ITEM_PATTERN, 1) != "")
    return F.transform(
        entry,
        lambda e: F.struct(
            F.regexp_replace(F.regexp_extract(e, ITEM_PATTERN, 2), r"(?U)^\s+|\s+$", "").alias("dish"),
            F.regexp_extract(e, ITEM_PATTERN, 1).cast("decimal(38,0)").alias("q"),
        ),
    )


def dish_popularity(fact: DataFrame) -> DataFrame:
    """Ordered quantity and order count per dish, from the items text.

    A dish named twice in one basket is merged within the row and counts that
    order once, so only the aggregate per dish is shuffled.
    """
    baskets = fact.select(_basket().alias("basket"))
    entries = baskets.select(F.posexplode("basket").alias("i", "e"), F.col("basket.dish").alias("dishes"))
    first = F.col("i") + 1 == F.array_position("dishes", F.col("e.dish"))
    return entries.groupBy(F.col("e.dish").alias("dish")).agg(
        F.sum("e.q").cast("long").alias("quantity"), F.count_if(first).alias("order_count")
    )


def dishes_ordered_together(fact: DataFrame) -> DataFrame:
    """Pairs of dishes that occur in one order, and how strongly they go together.

    Lift is how many times more often the two are ordered together than if
    they were independent.  Orders with the same dishes are counted first, so
    each different basket is paired up once, however often it is ordered.
    """
    dishes = F.array_sort(F.array_distinct(F.transform(_basket(), lambda e: e["dish"])))
    baskets = fact.select(dishes.alias("dishes")).filter(F.size("dishes") > 0).groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
    orders = baskets.select(F.explode("dishes").alias("dish"), "n").groupBy("dish").agg(F.sum("n").alias("orders"))
    later = F.slice("dishes", F.col("i") + 2, F.size("dishes"))
    pairs = (
        baskets.select(F.posexplode("dishes").alias("i", "dish_a"), "dishes", "n")
        .select("dish_a", F.explode(later).alias("dish_b"), "n")
        .groupBy("dish_a", "dish_b")
        .agg(F.sum("n").alias("order_count"))
    )
    both = F.col("order_count").cast("double")
    return (
        pairs.join(orders.select(F.col("dish").alias("dish_a"), F.col("orders").alias("a")), "dish_a")
        .join(orders.select(F.col("dish").alias("dish_b"), F.col("orders").alias("b")), "dish_b")
        .select(
            "dish_a",
            "dish_b",
            "order_count",
            (both / F.col("a")).alias("share_of_a"),
            (both / F.col("b")).alias("share_of_b"),
            (both * baskets.agg(F.sum("n")).scalar() / (F.col("a").cast("double") * F.col("b"))).alias("lift"),
        )
    )


def kitchen_load_peaks(fact: DataFrame, dim_r: DataFrame) -> DataFrame:
    """The most orders that a restaurant had in preparation at once, per day, and when first.

    An order is in preparation from its placement until its preparation time
    has passed; the load is looked at whenever an order is placed.  Orders
    that landed twice count once.  Starts and ends are summed by moment, and
    each day is counted on its own from the load carried into it, so a busy
    restaurant's history isn't one task.
    """
    orders = (
        fact.filter(F.col("order_placed_at").isNotNull() & (F.col("kpt_duration_minutes") > 0))
        .select("restaurant_key", "order_id", "order_placed_at", "kpt_duration_minutes")
        .distinct()
    )
    seconds = (F.col("kpt_duration_minutes") * 60).cast("decimal(18,6)")
    ready = F.col("order_placed_at") + F.make_dt_interval(secs=seconds)
    change = F.explode(
        F.array(
            F.struct(F.col("order_placed_at").alias("at"), F.lit(1).alias("step")),
            F.struct(ready.alias("at"), F.lit(-1).alias("step")),
        )
    )
    moments = (
        orders.select("restaurant_key", change.alias("c"))
        .groupBy("restaurant_key", F.col("c.at").alias("at"))
        .agg(F.sum("c.step").alias("step"), F.max("c.step").alias("kind"))
        .withColumn("order_date", F.to_date("at"))
    )
    earlier = Window.partitionBy("restaurant_key").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy("restaurant_key", "order_date")
        .agg(F.sum("step").alias("net"))
        .select("restaurant_key", "order_date", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    )
    today = Window.partitionBy("restaurant_key", "order_date").orderBy("at")
    return (
        moments.withColumn("load", F.sum("step").over(today))
        .filter("kind = 1")
        .groupBy("restaurant_key", "order_date")
        .agg(F.max("load").alias("load"), F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"))
        .join(carried, ["restaurant_key", "order_date"])
        .join(dim_r.select("restaurant_key", "restaurant_id"), "restaurant_key")
        .select("restaurant_id", "order_date", (F.col("load") + F.col("carried")).alias("peak_orders"), "peak_at")
    )


def weekday_hour_demand(fact: DataFrame) -> DataFrame:
    """Orders and revenue by ISO weekday (1 = Monday) and hour of day."""
    weekday = ((F.dayofweek("order_date") + F.lit(5)) % 7 + 1).cast("int")
    return (
        fact.filter(F.col("order_placed_at").isNotNull())
        .groupBy(weekday.alias("weekday"), "order_hour")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
            F.count_distinct("order_date").alias("days_seen"),
        )
    )


def daily_status_pivot(fact: DataFrame) -> DataFrame:
    """Orders per date split into Delivered, Rejected, Cancelled, other and NULL status."""
    s = F.col("order_status")
    known = s.isin("Delivered", "Rejected", "Cancelled")
    return fact.groupBy("order_date").agg(
        count_where(s == "Delivered").alias("delivered"),
        count_where(s == "Rejected").alias("rejected"),
        count_where(s == "Cancelled").alias("cancelled"),
        count_where(s.isNotNull() & ~known).alias("other_status"),
        count_where(s.isNull()).alias("null_status"),
    )


def revenue_rollup_by_location(fact: DataFrame, dim_r: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant, subzone, city and in total.

    Aggregates per restaurant key first, joins the small per-restaurant
    result to the dimension, then rolls up; the rollup works on one row per
    restaurant instead of one per order.
    """
    per_key = fact.groupBy("restaurant_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    located = per_key.join(dim_r.select("restaurant_key", "restaurant_id", "subzone", "city"), "restaurant_key")
    rolled = located.rollup("city", "subzone", "restaurant_id").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").cast("long").alias("total_orders"),
        F.sum("rev").cast("decimal(22,2)").alias("total_revenue"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("grouping_level"), "city", "subzone", "restaurant_id", "total_orders", "total_revenue"
    )


def restaurant_revenue_rank_by_city(performance: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue restaurants of each city (ties by id).

    The window runs over one row per restaurant, partitioned by city.
    """
    w = Window.partitionBy("city").orderBy(F.desc_nulls_last("total_revenue"), F.asc("restaurant_id"))
    return (
        performance.withColumn("city_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("city_rank") <= top)
        .select("city", "city_rank", "restaurant_id", "restaurant_name", "total_orders", "total_revenue")
    )


def rolling_7day_revenue(fact: DataFrame) -> DataFrame:
    """Daily orders and revenue with trailing seven-calendar-day totals.

    The window runs over one row per date (a few hundred per year), ordered
    by the day number so the frame is seven calendar days, not seven rows.
    """
    daily = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("daily_orders"), F.sum("total_amount").alias("_rev"))
        .withColumn("daily_revenue", F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "order_date",
        "daily_orders",
        "daily_revenue",
        F.sum("daily_orders").over(w).cast("long").alias("rolling_7day_orders"),
        F.sum("daily_revenue").over(w).cast("decimal(22,2)").alias("rolling_7day_revenue"),
    )


def customer_order_summary(fact: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Per customer with orders: orders, revenue, first and last order, restaurants, delivered."""
    per_key = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("total_amount").alias("total_revenue"),
        F.min("order_placed_at").alias("first_order_at"),
        F.max("order_placed_at").alias("last_order_at"),
        F.count_distinct("restaurant_key").alias("distinct_restaurants"),
        count_where(F.col("order_status") == "Delivered").alias("delivered_orders"),
    )
    return per_key.join(dim_c.select("customer_key", "customer_id"), "customer_key").select(
        "customer_id",
        "order_count",
        "total_revenue",
        "first_order_at",
        "last_order_at",
        "distinct_restaurants",
        "delivered_orders",
    )


def customer_order_sequence(fact: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Each customer's distinct orders numbered in time, with minutes since the previous.

    One customer (the empty id, say) may hold a large share of all orders,
    so the numbering is not one window per customer.  Orders are split into
    (customer, hour) buckets; a small per-bucket table (count and latest
    time) gives each bucket its offset and the time of the order before it,
    and the row numbering then runs per bucket.  Bucket order equals time
    order, so the result is the same as one window over the customer.
    """
    triples = (
        fact.filter(F.col("order_placed_at").isNotNull())
        .select("customer_key", "order_id", "order_placed_at")
        .distinct()
        .withColumn("_bucket", F.date_trunc("hour", F.col("order_placed_at").cast("timestamp")))
    )
    buckets = triples.groupBy("customer_key", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max("order_placed_at").alias("_last")
    )
    by_customer = Window.partitionBy("customer_key").orderBy("_bucket")
    offsets = buckets.select(
        "customer_key",
        "_bucket",
        F.coalesce(F.sum("_n").over(by_customer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_customer).alias("_prev_bucket_last"),
    )
    w = Window.partitionBy("customer_key", "_bucket").orderBy("order_placed_at", "order_id")
    prev = F.coalesce(F.lag("order_placed_at").over(w), F.col("_prev_bucket_last"))
    micros = F.unix_micros(F.col("order_placed_at").cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))
    numbered = triples.join(offsets, ["customer_key", "_bucket"]).select(
        "customer_key",
        "order_id",
        "order_placed_at",
        (F.col("_offset") + F.row_number().over(w)).cast("long").alias("order_seq"),
        F.floor(micros / F.lit(60_000_000)).cast("long").alias("minutes_since_previous"),
    )
    return numbered.join(dim_c.select("customer_key", "customer_id"), "customer_key").select(
        "customer_id", "order_id", "order_placed_at", "order_seq", "minutes_since_previous"
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-order week and weeks since, with the cohort size.

    Customer-weeks are distinct pairs (one row per customer per active
    week), so the first-week aggregate and the cohort counts work on that
    reduced table rather than on order rows.
    """
    week = F.date_sub(F.col("order_date"), (F.dayofweek("order_date") + F.lit(5)) % 7)
    active = (
        fact.filter(F.col("order_placed_at").isNotNull())
        .select("customer_key", week.alias("week"))
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("week").alias("cohort_week"))
    tagged = active.join(first, "customer_key").withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = tagged.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "active_customers", "cohort_size")


def unusual_demand_days(fact: DataFrame, dim_r: DataFrame) -> DataFrame:
    """Days on which a restaurant had far fewer or more orders than on the four same weekdays before.

    The usual number is the median of those four days.  A day is unusual if it
    is off by more than three times the square root of that number (or of one).
    Restaurants count from four weeks after their first order.  Every daily count
    is added to its own day and to the four days that compare with it, so days
    without orders need no calendar: only those that some order bears on appear.
    """
    orders = fact.where("order_placed_at is not null").select("restaurant_key", "order_id", "order_placed_at").distinct()
    daily = orders.groupBy("restaurant_key", F.to_date("order_placed_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    since = F.min("day").over(Window.partitionBy("restaurant_key"))
    weeks = F.explode(F.array(*map(F.lit, range(5))))
    compared = daily.select("restaurant_key", "day", "n", since.alias("since"), weeks.alias("week"))
    before = [F.sum(F.when(F.col("week") == i, F.col("n")).otherwise(0)) for i in range(1, 5)]
    days = (
        compared.groupBy("restaurant_key", "since", F.date_add("day", F.col("week") * 7).alias("order_date"))
        .agg(
            F.sum(F.when(F.col("week") == 0, F.col("n")).otherwise(0)).alias("order_count"),
            (sum(before[1:], before[0]) - F.greatest(*before) - F.least(*before)).alias("twice_usual"),
        )
        .where((F.col("order_date") >= F.date_add("since", 28)) & (F.col("order_date") <= daily.agg(F.max("day")).scalar()))
    )
    off = 2 * F.col("order_count") - F.col("twice_usual")
    return (
        days.where(off * off > 18 * F.greatest("twice_usual", F.lit(2)))
        .join(dim_r.select("restaurant_key", "restaurant_id"), "restaurant_key")
        .select("restaurant_id", "order_date", "order_count", (F.col("twice_usual") / F.lit(2)).cast("decimal(20,1)").alias("usual_orders"))
    )


def rejected_order_followup(fact: DataFrame, dim_r: DataFrame, dim_c: DataFrame, minutes: int = 120) -> DataFrame:
    """What customers did within ``minutes`` after a restaurant rejected their order, and the amounts lost.

    Orders without a named customer are left out.  Time is cut into spans of
    ``minutes``; accepted orders count in their own span and the one before,
    so that a customer with very many orders is dealt out over spans.  Customers
    who never had an order rejected are left out before anything is sorted.
    """
    concerned = fact.where("order_status = 'Rejected'").select("customer_key").distinct()
    nameless = dim_c.where("trim(customer_id) = ''").select("customer_key")
    orders = (
        fact.where("order_placed_at is not null")
        .join(concerned.join(nameless, "customer_key", "left_anti"), "customer_key", "left_semi")
        .groupBy("restaurant_key", "customer_key", "order_id", "order_placed_at")
        .agg(
            F.coalesce(F.bool_or(F.col("order_status") == "Rejected"), F.lit(False)).alias("rejected"),
            F.max("total_amount").alias("amount"),
        )
        .withColumn("at", F.unix_micros(F.col("order_placed_at").cast("timestamp")))
    )
    length = minutes * 60_000_000
    span = F.floor(F.col("at") / F.lit(length))
    spans = orders.withColumn("span", F.explode(F.when(F.col("rejected"), F.array(span)).otherwise(F.array(span, span - 1))))
    accepted = F.when(~F.col("rejected"), F.col("at"))

    def soon(*keys: str) -> Column:
        later = Window.partitionBy("customer_key", "span", *keys).orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.min(accepted).over(later) - F.col("at") <= length, F.lit(False))

    outcomes = spans.withColumns({"here": soon("restaurant_key"), "anywhere": soon()}).where("rejected")
    lost = F.when(~F.col("here"), F.col("amount"))
    return (
        outcomes.groupBy("restaurant_key")
        .agg(
            F.count(F.lit(1)).alias("rejected_orders"),
            count_where(F.col("here")).alias("reordered_here"),
            count_where(~F.col("here") & F.col("anywhere")).alias("reordered_elsewhere"),
            count_where(~F.col("anywhere")).alias("not_reordered"),
            F.coalesce(F.sum(lost), F.lit(0)).cast("decimal(22,2)").alias("lost_amount"),
        )
        .join(dim_r.select("restaurant_key", "restaurant_id"), "restaurant_key")
        .select("restaurant_id", "rejected_orders", "reordered_here", "reordered_elsewhere", "not_reordered", "lost_amount")
    )
