"""Build individual derived tables directly from the raw feeds, with default or custom rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import explode_rows, evaluate_once
from feedworks.model import customers, orders, revenue
from feedworks.model.shop import Shop
from feedworks.operators.dedup import highest_ranked
from feedworks.sources.warehouse import Warehouse


def orders_deduped(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate orders and write the latest raw version of each.

    Upstream systems resend orders, which downstream steps would double-count. The latest version is
    kept even if it has missing values, and timestamp ties are broken by row contents.
    """
    return Warehouse(spark, warehouse).replace(
        "orders_deduped", Shop(spark, source).orders_deduped
    )


def clean_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    blank_is_unknown: bool = False,
) -> DataFrame:
    """Write valid orders with a numeric price, normalised status, parsed date and line total.

    An order is valid if its latest version has a 32-bit quantity and a parseable price. Unparseable
    dates become null and missing statuses become "unknown"; neither drops the order.
    """
    clean_df = orders.clean(Shop(spark, source).orders_deduped, blank_is_unknown)
    return Warehouse(spark, warehouse).replace("clean_orders", clean_df)


def current_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write each customer's highest version, so that an order joins to at most one record.

    Null fields are not filled from older versions. The table is written with address and tags
    nested, and returned flattened.
    """
    current_df = Shop(spark, source).current_customers
    return customers.flatten(
        Warehouse(spark, warehouse).replace("current_customers", current_df)
    )


def customer_order_summary(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    min_orders: int = 1,
    unassigned_id: int = revenue.UNASSIGNED_ID,
) -> DataFrame:
    """Write order count and revenue per customer with at least ``min_orders`` clean orders.

    Orders without a customer are grouped under ``unassigned_id``, so that revenue reconciles.
    Override the default if a real customer has id 0. Cancelled orders and refunds are included.
    """
    shop = Shop(spark, source)
    summary_df = revenue.summarize(
        shop.order_amounts, shop.current("name"), min_orders, unassigned_id
    )
    return Warehouse(spark, warehouse).replace("customer_order_summary", summary_df)


def tag_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write customer summary revenue aggregated by current tag.

    Every occurrence of a tag receives the customer's full revenue, so the totals overlap. Null and
    empty tags are skipped, and tags are case- and whitespace-sensitive.
    """
    shop = Shop(spark, source)
    totals_df = revenue.tag_totals(shop.customer_totals, shop.current("tags"))
    return Warehouse(spark, warehouse).replace("tag_revenue", totals_df)


def repeat_customer_summary(
    spark: SparkSession, source: str, warehouse: str | None = None, min_orders: int = 2
) -> DataFrame:
    """Overwrite the summary and tag revenue tables, including only repeat customers.

    Both tables are committed atomically, so readers never see inconsistent thresholds.
    """
    shop = Shop(spark, source)
    with Warehouse(spark, warehouse).transaction() as tx:
        summary_df = tx.replace(
            "customer_order_summary",
            revenue.summarize(shop.order_amounts, shop.current("name"), min_orders),
        )
        tx.replace("tag_revenue", revenue.tag_totals(summary_df, shop.current("tags")))
    return summary_df


def attributed_customer_summary(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write a summary of real customers only, for consumers that must not see the sentinel id 0.

    A single pass routes full rows without a customer to ``unassigned_orders`` and the amounts of
    all other orders to ``attributed_orders``, from which the summary is aggregated.
    """
    shop = Shop(spark, source)
    clean_df = shop.clean_orders
    target_table = F.when(F.col("customer_id").isNull(), "unassigned_orders").otherwise(
        "attributed_orders"
    )
    columns_by_table = {
        "attributed_orders": ["order_id", "customer_id", "line_total"],
        "unassigned_orders": clean_df.columns,
    }
    with Warehouse(spark, warehouse).transaction() as tx:
        tx.route(clean_df, target_table, columns_by_table, replace=True)
        summary_df = revenue.summarize(
            tx.read("attributed_orders"), shop.current("name")
        )
        return tx.replace("attributed_customer_summary", summary_df)


def exact_money_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue per customer in exact cents, with the same result for any partitioning.

    Floating-point sums depend on the order of addition, so each price string is parsed as a
    decimal and rounded to the nearest cent before it is multiplied and summed.
    """
    shop = Shop(spark, source)
    return revenue.summarize(shop.exact_amounts, shop.current("name"))


def strict_cast_check(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report quantity and price cast failures, and write ``clean_orders`` only if there are none.

    Use when silently dropping an unparseable amount is unacceptable. The report has one row per
    column, with the first offending order. Orders whose latest version has a null quantity or price
    are not checked. On failure, any existing ``clean_orders`` table is left unchanged.
    """
    shop = Shop(spark, source)
    store = Warehouse(spark, warehouse)
    columns = ("quantity", "price")
    invalid_flags = F.struct(
        *(orders.parsed(name).isNull().alias(name) for name in columns)
    )
    checked_df = (
        shop.newest("order_id", *columns)
        .dropna(subset=columns)
        .withColumn("bad", evaluate_once(invalid_flags))
    )

    def build_cast_metrics(name: str) -> Column:
        is_invalid = F.col(f"bad.{name}")
        invalid_order_id = F.when(is_invalid, F.col("order_id"))
        return F.struct(
            F.count("*").alias("checked_rows"),
            F.count_if(is_invalid).alias("bad_rows"),
            F.min(invalid_order_id).alias("first_bad_order_id"),
            F.min_by(name, invalid_order_id).cast("string").alias("first_bad_value"),
            (F.count_if(is_invalid) == 0).alias("passed"),
        ).alias(name)

    report_df = store.replace(
        "strict_cast_report",
        checked_df.agg(*map(build_cast_metrics, columns))
        .select(
            explode_rows(
                {"column_name": name, "found": F.col(name)} for name in columns
            )
        )
        .select("column_name", "found.*"),
    )
    if report_df.filter(~F.col("passed")).isEmpty():
        store.replace("clean_orders", shop.clean_orders)
    return report_df


def rejected_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the orders that cleaning drops, with the reason and whether any version was valid.

    The stored table keeps each rejected record in full, so it can be returned upstream or repaired.
    """
    versions_df = Shop(spark, source).raw_orders.withColumn(
        "reason", evaluate_once(orders.rejection_reason())
    )
    is_valid = F.col("reason").isNull()
    rank = F.struct(*orders.COPY_RANK, "reason")
    latest_df = highest_ranked(
        versions_df, ["order_id"], rank, had_usable_copy=F.bool_or(is_valid)
    )
    rejected_df = Warehouse(spark, warehouse).replace(
        "rejected_orders", latest_df.filter(~is_valid)
    )
    return rejected_df.select(
        "order_id", "customer_id", "quantity", "price", "reason", "had_usable_copy"
    )
