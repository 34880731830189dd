"""Reports on re-sent orders: lost revenue, customer reassignments and resend delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.common import is_distinct_from
from feedworks.functions.dates import seconds_between
from feedworks.model import orders
from feedworks.model.shop import Shop

_SECONDS_PER_DAY = 24 * 3600


def recoverable_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders that cleaning drops because an invalid version superseded a valid one.

    Each row holds the last valid version, its timestamp ``usable_at``, and the ``reason`` the latest
    version was rejected. The line totals sum to the revenue that a fallback would recover.
    """
    rank = orders.copy_rank()
    valid_rank = F.when(orders.is_usable(), rank)
    recoverable_df = (
        Shop(spark, source)
        .raw_orders.groupBy("order_id")
        .agg(F.max(rank).alias("newest"), F.max(valid_rank).alias("usable"))
        .filter(F.col("newest") > F.col("usable"))
        .select("order_id", "usable", "newest.quantity", "newest.price")
        .select("order_id", "usable.*", orders.rejection_reason().alias("reason"))
    )
    return orders.parse_orders(recoverable_df).selectExpr(
        "order_id",
        "customer_id",
        "status",
        "line_total",
        "updated_at AS usable_at",
        "reason",
    )


def reassigned_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose customer differs between the first and latest versions.

    These explain why a customer's historical revenue changes between builds. ``change`` is "claimed"
    if the first version had no customer, "orphaned" if the latest has none, and otherwise "moved".
    ``line_total`` is null if the latest version is invalid.
    """
    versions_df = Shop(spark, source).raw_orders.dropna(subset="order_id")
    first_customer = F.min(orders.copy_rank(["customer_id"]))["customer_id"]
    latest_df = orders.deduplicate_orders(
        versions_df, ["price"], first_customer_id=first_customer
    )
    first_id = F.col("first_customer_id")
    last_id = F.col("customer_id")
    change = (
        F.when(first_id.isNull(), "claimed")
        .when(last_id.isNull(), "orphaned")
        .otherwise("moved")
    )
    return orders.parse_orders(
        latest_df.filter(is_distinct_from(first_id, last_id))
    ).select("order_id", first_id, last_id, change.alias("change"), "line_total")


def resend_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count re-sent orders by days until their final version, to help set a late-data threshold.

    Returns one row per delay, rounded up to whole days. ``settled_share`` is the cumulative
    fraction of re-sent orders that no longer change after that many days.
    """
    delay = seconds_between(F.min("updated_at"), F.max("updated_at"))
    histogram_df = (
        Shop(spark, source)
        .raw_orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(delay.alias("delay"))
        .filter(F.col("delay") > 0)
        .groupBy(
            F.ceil(F.col("delay") / _SECONDS_PER_DAY).cast("int").alias("within_days")
        )
        .agg(F.count("*").alias("order_count"))
    )
    # Unpartitioned windows are safe here: aggregation leaves at most one row per calendar day.
    cumulative_count = F.sum("order_count").over(Window.orderBy("within_days"))
    total_count = F.sum("order_count").over(Window.partitionBy())
    return histogram_df.withColumn("settled_share", cumulative_count / total_count)
