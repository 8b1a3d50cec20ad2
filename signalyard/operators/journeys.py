"""What visitors did over time: clicks before a sale, and visitors by the month they first came.

A sale belongs to the visitors who made the click it is credited to. Repeated
rows and later deliveries of a click or purchase count once. One visitor may
hold a large share of all clicks, so nothing here needs all clicks of a visitor in
one task, and only a bounded number of sales is compared with the same click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.functions.dates import utc_date

SALE = ["purchase_id", "click_id", "revenue", "purchase_timestamp", "user_id"]
MICROS_PER_HOUR = 3_600_000_000
# Moments of sale in a tenth of the attribution window that a buyer's clicks are compared with one by one.
MOST_COMPARED = 2


def visitor_clicks(clicks: DataFrame) -> DataFrame:
    """The different ``click_id, user_id, channel, click_timestamp`` with a visitor and a time."""
    known = clicks.where(F.col("user_id").isNotNull() & F.col("click_timestamp").isNotNull())
    return known.select("click_id", "user_id", "channel", "click_timestamp").distinct()


def visitor_sales(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """The different purchases, each once for every visitor who made its click."""
    known = clicks.where(F.col("user_id").isNotNull()).select("click_id", "user_id")
    # Clicks that sold nothing go first; what stays is dealt by click already, as the join needs it.
    buyers = known.join(purchases.select("click_id"), "click_id", "left_semi").distinct()
    bought = purchases.select("purchase_id", "click_id", "revenue", "purchase_timestamp").distinct()
    return bought.join(buyers, "click_id").select(*SALE)


def _label(channel: Column) -> Column:
    """A text that is never NULL and tells a NULL channel from every other."""
    return F.coalesce(F.concat(F.lit("="), channel), F.lit(""))


def running_totals(points: DataFrame, keys: list[str], order: str, value: str, span: int) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows of the same ``keys`` up to this ``order``, ties included.

    ``order`` is an integer. Rows are summed within stretches of ``span`` and
    start from the sum of all earlier stretches, so a key with very many rows
    is spread over as many tasks as it has stretches.
    """
    placed = points.withColumn("_stretch", F.floor(F.col(order) / F.lit(span)))
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(*keys, "_stretch").agg(F.sum(value).alias(value))
        .withColumn(value, F.sum(value).over(earlier))
        .where(F.col(value) != 0)
        .withColumns({order: F.col("_stretch") * F.lit(span), "_carried": F.lit(True)})
    )
    within = Window.partitionBy(*keys, "_stretch").orderBy(order)
    both = placed.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    return both.withColumn("total", F.sum(value).over(within)).where(~F.col("_carried")).drop("_carried", "_stretch")


def _periods(instant: str, span: int) -> Column:
    """A row for each period of ``span`` microseconds that the ``span`` before ``instant`` touches."""
    own = F.floor(F.col(instant) / F.lit(span))
    return F.explode(F.array(own - 1, own))


def _single_clicks(touches: DataFrame, moments: DataFrame, window: int, span: int) -> DataFrame:
    """One row for each click within ``window`` before a moment of sale.

    A click meets every moment of its buyer's period and the next, so these must be few.
    """
    near = moments.select("user_id", "sold", _periods("sold", span).alias("period"))
    within = F.col("at").between(F.col("sold") - window, F.col("sold"))
    return touches.join(near, ["user_id", "period"]).where(within).select("user_id", "sold", "label", F.lit(1).alias("touches"))


def _counted_clicks(touches: DataFrame, moments: DataFrame, window: int, span: int) -> DataFrame:
    """Rows whose ``touches`` add up to the clicks within ``window`` before a moment of sale, from running totals.

    The number of a buyer's clicks on a channel within the window is a difference of
    two running totals, so the work grows with clicks plus sales, never with their pairs.
    """
    near = moments.select("user_id", "sold", _periods("sold", span).alias("period")).groupBy("user_id", "period").agg(
        F.min("sold").alias("first_sold"), F.max("sold").alias("last_sold")
    )
    within = F.col("at").between(F.col("first_sold") - window, F.col("last_sold"))
    same = (touches["user_id"] == near["user_id"]) & (touches["period"] == near["period"])
    # Dealt out once for the channels and both uses in the running totals, evenly also for a busy buyer.
    touches = touches.join(near, same & within, "left_semi").select("user_id", "label", "at").repartition("user_id", "label", "at")
    channels = touches.groupBy("user_id", "label").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    # Three places per microsecond: before its clicks, the clicks, after them.
    ends = F.create_map(F.lit(1), F.col("sold") * 3 + 2, F.lit(-1), (F.col("sold") - window) * 3)
    asked = (
        moments.join(channels, "user_id")
        .where((F.col("first_at") <= F.col("sold")) & (F.col("last_at") >= F.col("sold") - window))
        .select("user_id", "sold", "label", F.explode(ends).alias("sign", "place"))
        .withColumn("clicks", F.lit(0))
    )
    made = touches.select("user_id", "label", (F.col("at") * 3 + 1).alias("place"), F.lit(1).alias("clicks"))
    counted = running_totals(
        asked.unionByName(made, allowMissingColumns=True), ["user_id", "label"], "place", "clicks", 3 * MICROS_PER_HOUR
    )
    # Ends without clicks before them add nothing.
    return counted.where(F.col("sign").isNotNull() & (F.col("total") > 0)).select(
        "user_id", "sold", "label", (F.col("sign") * F.col("total")).alias("touches")
    )


def multi_touch_attribution(clicks: DataFrame, purchases: DataFrame, window_hours: int = 720) -> DataFrame:
    """Sales and revenue per channel, each sale shared equally by its buyer's clicks before it.

    Clicks count from ``window_hours`` before the sale up to its moment, both
    included; a sale without any is left out. NULL revenue counts as 0 and a
    NULL channel is a channel of its own.

    Sales of one buyer at the same moment have the same clicks before them and are
    counted as one. Most buyers have few such moments, and these are compared with the
    buyer's clicks directly. If a buyer has more than ``MOST_COMPARED`` of them in a
    tenth of the window, the rest take their number of clicks from running totals.
    """
    window, span = window_hours * MICROS_PER_HOUR, max(window_hours, 1) * MICROS_PER_HOUR
    touches = visitor_clicks(clicks).select(
        "user_id", _label(F.col("channel")).alias("label"), F.unix_micros("click_timestamp").alias("at")
    ).withColumn("period", F.floor(F.col("at") / F.lit(span)))
    sales = visitor_sales(clicks, purchases).groupBy("user_id", F.unix_micros("purchase_timestamp").alias("sold")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")
    )
    together = Window.partitionBy("user_id", F.floor(F.col("sold") / F.lit(span // 10))).orderBy("sold")
    moments = sales.select("user_id", "sold").withColumn("place", F.count("sold").over(together))
    few, others = moments.where(F.col("place") <= MOST_COMPARED), moments.where(F.col("place") > MOST_COMPARED)
    found = _single_clicks(touches, few, window, span).unionByName(_counted_clicks(touches, others, window, span))
    per_channel = (
        found.groupBy("user_id", "sold", "label").agg(F.sum("touches").alias("touches"))
        .where(F.col("touches") > 0)
        .withColumn("share", F.col("touches") / F.sum("touches").over(Window.partitionBy("user_id", "sold")))
        .join(sales, ["user_id", "sold"])
    )
    return per_channel.groupBy("label").agg(
        F.sum(F.col("share") * F.col("sales")).alias("credited_sales"),
        F.sum(F.col("share") * F.col("revenue")).alias("credited_revenue"),
    ).select(
        F.when(F.col("label") != "", F.substr("label", F.lit(2))).alias("channel"), "credited_sales", "credited_revenue"
    )


def _month_number(instant: Column) -> Column:
    day = utc_date(instant)
    return F.year(day) * 12 + F.month(day) - 1


def cohort_revenue(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Visitors by the UTC month of their first click, followed over calendar months.

    For each month in which visitors of a cohort click or buy: how many the
    cohort has, how many of them click, how many buy, and what they spend (NULL
    revenue as 0). Months before the first click count from it backwards.
    Buyers without a dated click belong to no cohort.

    Clicks and sales are reduced to one row per visitor and month first, so a
    visitor never has more rows than there are months.
    """
    came = visitor_clicks(clicks).select(
        "user_id", _month_number(F.col("click_timestamp")).alias("month"),
        F.lit(1).alias("clicked"), F.lit(0).alias("bought"), F.lit(0.0).alias("revenue"),
    )
    spent = visitor_sales(clicks, purchases).select(
        "user_id", _month_number(F.col("purchase_timestamp")).alias("month"),
        F.lit(0).alias("clicked"), F.lit(1).alias("bought"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    months = came.unionByName(spent).groupBy("user_id", "month").agg(
        F.max("clicked").alias("clicked"), F.max("bought").alias("bought"), F.sum("revenue").alias("revenue")
    )
    first = F.min(F.when(F.col("clicked") == 1, F.col("month"))).over(Window.partitionBy("user_id"))
    followed = (
        months.withColumn("first", first).where(F.col("first").isNotNull())
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.sum("clicked").alias("active_users"), F.sum("bought").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    # Everyone is active in the month that makes the cohort.
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return followed.withColumn("cohort_users", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_users", "active_users", "buyers", "revenue",
    )
