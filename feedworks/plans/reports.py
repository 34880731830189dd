"""Revenue reports by order, day, product, location, cohort and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.common import evaluate_once, total
from feedworks.functions.dates import month_label, month_number
from feedworks.functions.tags import distinct_tags
from feedworks.model import revenue
from feedworks.model.shop import Shop
from feedworks.operators.ordering import with_running_aggregates
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.sources.scratch import materialize


def orders_with_customers(spark: SparkSession, source: str) -> DataFrame:
    """Join clean orders to current customer records without dropping or duplicating orders.

    Orders without a customer get customer id 0. ``matched`` distinguishes a missing record from
    an empty one.
    """
    shop = Shop(spark, source)
    orders_df = shop.clean(
        "order_id", "customer_id", "status", "order_date", "line_total"
    )
    customer_columns = ("name", "email", "record_version", "city", "state")
    customers_df = shop.current(*customer_columns).withColumn("matched", F.lit(True))
    joined_df = shop.join_customers(orders_df, customers_df, booked=True).fillna(
        False, "matched"
    )
    return joined_df.select(*orders_df.columns, "matched", *customer_columns)


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, customers and revenue by date, with 7-day rolling and cumulative revenue.

    The rolling window spans calendar days, including days without orders. Orders with a null date
    are excluded.
    """
    daily_df = (
        Shop(spark, source)
        .dated_orders.groupBy("order_date")
        .agg(
            F.count("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("line_total").alias("revenue"),
        )
    )
    # Unpartitioned windows are safe here: aggregation leaves one row per calendar day.
    date_window = Window.orderBy(F.unix_date("order_date"))
    cumulative_window = date_window.rangeBetween(Window.unboundedPreceding, 0)
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(cumulative_window),
        }
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per status, with at most 0.05% rank error.

    Uses mergeable sketches, since exact percentiles would send all values of a status to one task.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "line_total", list(probabilities.values()), accuracy=2000
    )
    return (
        Shop(spark, source)
        .clean("status", "line_total")
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            F.min("line_total").alias("min_total"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("line_total").alias("max_total"),
        )
    )


def product_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up orders, units, revenue and cancelled revenue by SKU, by product line and overall.

    Unlisted SKUs are grouped under a null product line; ``level`` distinguishes it from a subtotal.
    """
    shop = Shop(spark, source)
    measures = {
        "order_count": F.count("order_id"),
        "units": F.sum("quantity"),
        "revenue": F.sum("line_total"),
        "cancelled_revenue": total(
            F.when(F.col("status") == "cancelled", F.col("line_total"))
        ),
    }
    sku_totals_df = (
        shop.clean("order_id", "sku", "quantity", "status", "line_total")
        .groupBy("sku")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    level = (
        F.when(F.grouping("product_line") == 1, "all")
        .when(F.grouping("sku") == 1, "line")
        .otherwise("sku")
    )
    return (
        sku_totals_df.join(shop.table("sku_prices"), "sku", "left")
        .rollup("product_line", "sku")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", "product_line", "sku", *measures)
    )


def revenue_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by each customer's current state and city. Unknown locations are null."""
    shop = Shop(spark, source)
    cities_df = materialize(
        shop.customer_totals.join(shop.current("state", "city"), "customer_id", "left")
        .groupBy("state", "city")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_revenue").alias("revenue"),
        )
    )
    return with_group_aggregates(
        cities_df,
        detect_skewed_keys(cities_df, ["state"]),
        state_revenue=F.sum("revenue"),
    )


def signup_cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate active customers and revenue by signup month and calendar months since signup.

    ``cohort_size`` includes customers who never ordered, so ``active_customers / cohort_size`` is
    a retention rate.
    """
    shop = Shop(spark, source)
    signups_df = shop.current("signup_date").dropna(subset="signup_date")
    cohorts_df = signups_df.select(
        "customer_id", month_number(F.col("signup_date")).alias("cohort")
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_df = shop.dated_orders.groupBy(
        "customer_id", month_number(F.col("order_date")).alias("month")
    ).agg(
        F.count("order_id").alias("order_count"), F.sum("line_total").alias("revenue")
    )
    activity_df = (
        monthly_df.join(cohorts_df, "customer_id")
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_offset"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return activity_df.join(cohort_sizes_df, "cohort").select(
        month_label(F.col("cohort")).alias("cohort"),
        "month_offset",
        "cohort_size",
        "active_customers",
        "order_count",
        "revenue",
    )


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all paying customers by exact revenue and compute their cumulative revenue share.

    Shows how much revenue depends on the top accounts. The global ranking never runs in one task.
    """
    amount = F.col("total_revenue")
    totals_df = Shop(spark, source).exact_totals.select("customer_id", "total_revenue")
    ranked_df = with_running_aggregates(
        totals_df.filter(
            (F.col("customer_id") != revenue.UNASSIGNED_ID) & (amount > 0)
        ),
        [amount.desc(), "customer_id"],
        sums={"position": F.lit(1), "running_revenue": amount},
    )
    grand_total = ranked_df.agg(F.sum(amount).cast("double")).scalar()
    share = (F.col("running_revenue").cast("double") / grand_total).alias(
        "running_share"
    )
    return ranked_df.select(
        "customer_id", "position", "total_revenue", "running_revenue", share
    )


def customer_tag_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer-level breakdown of each tag's revenue.

    Emits one row per element of a current tag array; summing by tag reproduces ``tag_revenue``.
    """
    shop = Shop(spark, source)
    exploded_df = revenue.explode_customer_tags(
        shop.customer_totals, shop.current("tags")
    )
    return exploded_df.select(
        "customer_id", "position", "tag", "order_count", "total_revenue"
    )


def top_customers_per_tag(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return the top customers by exact revenue for each tag.

    Spark applies the limit in each task before the shuffle, so heavily skewed tags stay cheap.
    """
    shop = Shop(spark, source)
    rank_window = Window.partitionBy("tag").orderBy(
        F.desc("total_revenue"), "customer_id"
    )
    return (
        shop.exact_totals.join(shop.current("name", "tags"), "customer_id")
        .withColumn("tag", F.explode(distinct_tags("tags")))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("tag", "position", "customer_id", "name", "total_revenue")
    )


def allocated_tag_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each customer's monthly revenue evenly across their tags, so totals are additive.

    Revenue from customers with no record or no tags is allocated to a null tag.
    """
    shop = Shop(spark, source)
    monthly_df = shop.clean_orders.groupBy(
        revenue.account_id(), month_number(F.col("order_date")).alias("order_month")
    ).agg(F.count("*").alias("rows"), F.sum("line_total").alias("amount"))
    tags_df = shop.current("tags").withColumn("tags", distinct_tags("tags"))
    return (
        monthly_df.join(tags_df, "customer_id", "left")
        .withColumn(
            "share", F.col("amount") / F.greatest(F.array_size("tags"), F.lit(1))
        )
        .withColumn("tag", F.explode_outer("tags"))
        .groupBy("order_month", "tag")
        .agg(F.sum("rows").alias("row_count"), F.sum("share").alias("revenue"))
        .withColumn("order_month", month_label(F.col("order_month")))
    )


def tag_pair_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate shared customers and revenue per tag pair, to explain overlap between tag totals.

    Pairs are generated within each tag array, avoiding a self-join, and customers with the same
    tags are pre-aggregated. Pairing a tag with itself gives that tag's customer count.
    """
    shop = Shop(spark, source)
    tag_sets_df = (
        shop.customer_totals.join(shop.current("tags"), "customer_id")
        .withColumn("tags", evaluate_once(F.sort_array(distinct_tags("tags"))))
        .groupBy("tags")
        .agg(F.count("*").alias("customers"), F.sum("total_revenue").alias("amount"))
    )
    pairs_df = materialize(
        tag_sets_df.select("*", F.posexplode("tags").alias("place", "tag_a"))
        .withColumn(
            "tag_b", F.explode(F.slice("tags", F.col("place") + 1, F.size("tags")))
        )
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("customers").alias("customer_count"), F.sum("amount").alias("revenue")
        )
    )
    is_self_pair = F.col("tag_a") == F.col("tag_b")
    tag_sizes_df = pairs_df.filter(is_self_pair).select("tag_a", "customer_count")
    union_size = F.col("size_a") + F.col("size_b") - F.col("customer_count")
    return (
        pairs_df.filter(~is_self_pair)
        .join(tag_sizes_df.toDF("tag_a", "size_a"), "tag_a")
        .join(tag_sizes_df.toDF("tag_b", "size_b"), "tag_b")
        .select(
            *pairs_df.columns, (F.col("customer_count") / union_size).alias("overlap")
        )
    )
