"""Advertising spend beside what the clicks it paid for brought in.

Ad platforms report an ad set's spend of a day again when they correct it. The
latest report of each ad set and day is the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.dates import utc_date
from signalyard.functions.numeric import safe_ratio
from signalyard.operators.marketing import purchases_per_click
from signalyard.sources.upsert import latest_per_key

SPEND_KEYS = ["ad_set_id", "spend_date"]
# A later report wins; of several at one time the highest amount, then the highest campaign.
REPORT_ORDER = ["reported_at", "spend", "campaign_id"]


def current_spend(reports: DataFrame) -> DataFrame:
    """The latest report of every ad set and day, with all its values, NULL amounts included."""
    return latest_per_key(reports, SPEND_KEYS, REPORT_ORDER)


def _long(column: Column) -> Column:
    return F.sum(column).cast("bigint")


def campaign_returns(spend: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per campaign and UTC day: spend, clicks, purchases, revenue and the ratios between them.

    ``spend`` has one row per ad set and day. A purchase counts for the day of
    its click, and a click with ``k`` purchases counts ``max(k, 1)`` times, as
    in the channel KPIs. Campaigns and days that only one side knows stay, with
    0 for what the other lacks; NULL campaigns and days are keys of their own.
    A ratio is NULL where its divisor is 0.

    Both sides are reduced to one row per key and stacked, so no join of the
    two is needed and a dominant campaign arrives as a few partial sums.
    """
    none, nothing = F.lit(0).cast("bigint"), F.lit(0.0)
    spent = spend.groupBy("campaign_id", F.col("spend_date").alias("day")).agg(
        F.coalesce(F.sum("spend"), nothing).alias("spend"),
        *[none.alias(c) for c in ("total_clicks", "total_purchases")],
        nothing.alias("total_revenue"),
    )
    earned = (
        clicks.join(purchases_per_click(purchases), "click_id", "left")
        .groupBy("campaign_id", utc_date(F.col("click_timestamp")).alias("day"))
        .agg(
            nothing.alias("spend"),
            _long(F.coalesce("_rows", F.lit(1))).alias("total_clicks"),
            _long(F.coalesce("_purchases", F.lit(0))).alias("total_purchases"),
            F.sum(F.coalesce("_revenue", nothing)).alias("total_revenue"),
        )
    )
    measures = ("spend", "total_clicks", "total_purchases", "total_revenue")
    totals = spent.unionByName(earned).groupBy("campaign_id", "day").agg(*[F.sum(c).alias(c) for c in measures])
    return totals.select(
        "*",
        safe_ratio(F.col("spend"), F.col("total_clicks")).alias("cost_per_click"),
        safe_ratio(F.col("spend"), F.col("total_purchases")).alias("cost_per_purchase"),
        safe_ratio(F.col("total_revenue"), F.col("spend")).alias("return_on_spend"),
    )
