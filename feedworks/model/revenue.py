"""Attribute the revenue of clean orders to customers and to their tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.common import evaluate_once
from feedworks.functions.money import parse_cents
from feedworks.model import orders

# Sentinel customer id that keeps orders without a customer in the output.
UNASSIGNED_ID = 0


def account_id(unassigned_id: int = UNASSIGNED_ID) -> Column:
    """Return the customer id to attribute revenue to, defaulting to ``unassigned_id``."""
    return F.coalesce("customer_id", F.lit(unassigned_id)).alias("customer_id")


def customer_totals(
    clean_df: DataFrame, min_orders: int = 1, unassigned_id: int = UNASSIGNED_ID
) -> DataFrame:
    """Compute order_count and total_revenue for each customer with at least ``min_orders`` orders.

    An order with a null order_id contributes to the revenue but not to the count.
    """
    return (
        clean_df.groupBy(account_id(unassigned_id))
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("line_total").alias("total_revenue"),
        )
        .filter(F.col("order_count") >= F.lit(min_orders))
    )


def summarize(
    clean_df: DataFrame,
    names: DataFrame,
    min_orders: int = 1,
    unassigned_id: int = UNASSIGNED_ID,
) -> DataFrame:
    """Build ``customer_order_summary``. Ids without a customer record are kept with a null name.

    ``names`` has one row per customer. Orders are aggregated before the join, so even a skewed
    customer is reduced to one row, and both sides are already partitioned by customer.
    """
    df = customer_totals(clean_df, min_orders, unassigned_id).join(
        names, "customer_id", "left"
    )
    return df.select("customer_id", "name", "order_count", "total_revenue")


def exact_amounts(deduped_df: DataFrame) -> DataFrame:
    """Return valid orders with a decimal ``line_total``, from prices parsed exactly to the cent."""
    amount = orders.parsed("quantity") * parse_cents(F.col("price"))
    df = deduped_df.select(
        "order_id", "customer_id", evaluate_once(amount).alias("line_total")
    )
    return df.filter(F.col("line_total").isNotNull())


def explode_customer_tags(summary_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Explode the summary to one row per customer tag, adding the tag and its 1-based position.

    Duplicate tags each produce a row; null and empty tags are dropped.
    """
    tagged_df = summary_df.join(customers.select("customer_id", "tags"), "customer_id")
    return (
        tagged_df.select(
            *summary_df.columns, F.posexplode("tags").alias("position", "tag")
        )
        .filter(F.col("tag") != "")
        .withColumn("position", F.col("position") + 1)
    )


def tag_totals(summary_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Build ``tag_revenue``. Each tag gets a customer's full revenue, so totals overlap."""
    return (
        explode_customer_tags(summary_df, customers)
        .groupBy("tag")
        .agg(F.sum("total_revenue").alias("revenue"))
    )
