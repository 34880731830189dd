"""Profile the raw feeds: keys, columns, formats and daily data quality."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.common import evaluate_once, total
from feedworks.functions.dates import month_label, month_number
from feedworks.functions.text import text_shape
from feedworks.model import orders
from feedworks.model.shop import Shop
from feedworks.operators import profile
from feedworks.operators.gaps import find_gaps
from feedworks.operators.joins import broadcast_if_small, union_all
from feedworks.operators.skew import find_frequent_values
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

# The key and the version column of each feed table.
_KEY_AND_VERSION_COLUMNS = {
    "raw_orders": ("order_id", "updated_at"),
    "raw_customers": ("customer_id", "record_version"),
    "order_batches": ("order_id", "updated_at"),
    "customer_batches": ("customer_id", "record_version"),
}

# 2**14 registers give a standard error of 0.8% in 16 kB per sketch.
_SKETCH_BITS = 14


def _profile_tables(
    shop: Shop,
    profiler: Callable[[DataFrame, str, str], DataFrame],
    names: Iterable[str] = ("raw_orders", "raw_customers"),
) -> DataFrame:
    return union_all(
        profiler(shop.table(name), *_KEY_AND_VERSION_COLUMNS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    )


def feed_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compare row and distinct key counts in each feed to measure duplication."""
    shop = Shop(spark, source)
    return _profile_tables(
        shop, lambda df, key, _: profile.key_profile(df, key), _KEY_AND_VERSION_COLUMNS
    )


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate order and customer ids, with their row and version counts.

    More rows than versions indicates exact duplicates or ties. Null ids are grouped as one key.
    """
    return _profile_tables(Shop(spark, source), profile.repeated_keys)


def conflicting_copies(spark: SparkSession, source: str) -> DataFrame:
    """Find orders and customers that have conflicting records for their latest version.

    For these keys, the tiebreaker rather than the producer determines which record is kept.
    """
    return _profile_tables(Shop(spark, source), profile.contested_keys)


def feed_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and length for all top-level and nested feed fields."""
    return _profile_tables(
        Shop(spark, source), lambda df, *_: profile.column_profile(df)
    )


def text_shape_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count total and parseable rows for each price and date format in the order feed.

    A shape masks digits as 9 and letters as A. ``first_seen`` shows when a format first appeared.
    """
    records = Shop(spark, source).raw_orders

    def profile_values(name: str) -> DataFrame:
        # Values are highly repetitive, so mask and parse each distinct value only once.
        grouped = records.dropna(subset=name).groupBy(name)
        return grouped.agg(
            F.lit(name).alias("column_name"),
            text_shape(name).alias("shape"),
            orders.parsed(name).isNotNull().alias("is_read"),
            F.count("*").alias("rows"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        ).withColumnRenamed(name, "text")

    return (
        union_all(map(profile_values, ("price", "order_date")))
        .groupBy("column_name", "shape")
        .agg(
            F.sum("rows").alias("row_count"),
            total(F.when(F.col("is_read"), F.col("rows"))).alias("parsed_rows"),
            F.min("text").alias("example"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def daily_feed_quality(
    spark: SparkSession,
    source: str,
    late_after_days: int = 3,
    alert_factor: int = 5,
    alert_min_rows: int = 5,
) -> DataFrame:
    """Count invalid and late order records per day, and flag likely upstream failures.

    A day alerts if its rate of invalid or undated rows exceeds ``alert_factor`` times the overall
    rate and at least ``alert_min_rows`` rows have that defect.
    """
    feed_day = F.col("updated_at").cast("date")
    records = Shop(spark, source).raw_orders.withColumn(
        "day", evaluate_once(orders.parsed("order_date"))
    )
    daily_counts = records.groupBy(feed_day.alias("feed_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(~orders.is_usable()).alias("unusable_rows"),
        F.count_if(F.col("day").isNull()).alias("undated_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer_rows"),
        F.count_if(F.datediff(feed_day, "day") > late_after_days).alias("late_rows"),
    )

    def exceeds_threshold(name: str) -> Column:
        # The window has only one row per day. Cross-multiply decimals to compare rates exactly.
        total_rows, total_defects = (
            F.sum(count_column).over(Window.partitionBy()).cast("decimal(19,0)")
            for count_column in ("row_count", name)
        )
        is_high_rate = (
            F.col(name) * total_rows > F.col("row_count") * alert_factor * total_defects
        )
        return is_high_rate & (F.col(name) >= alert_min_rows)

    return daily_counts.withColumn(
        "alert", exceeds_threshold("unusable_rows") | exceeds_threshold("undated_rows")
    )


def order_batch_drift(
    spark: SparkSession, source: str, tolerance: float = 0.1
) -> DataFrame:
    """Compare each incremental batch with the stored orders to detect data drift before merging.

    Returns one row per batch and feature (``trait``): status, quantity, price format, date format.
    ``drift`` is the total variation distance: the fraction of the batch's rows that would have to
    change to match the baseline distribution. ``risen_value`` is the largest contributor. A feature
    passes if its drift is at most ``tolerance``.
    """
    shop = Shop(spark, source)
    records = union_all([shop.raw_orders, shop.table("order_batches")])
    feature, text = F.col("trait"), F.col("text")
    value = (
        F.when(feature == "status", orders.clean_status("text"))
        .when(feature == "quantity", text)
        .otherwise(F.regexp_replace(text_shape(text), "9[9,]*", "9"))
    )
    format_exprs = ["price AS price_form", "order_date AS date_form"]
    counts = materialize(
        records.selectExpr(
            "batch_no", "status", "string(quantity) AS quantity", *format_exprs
        )
        .unpivot("batch_no", None, "trait", "text")
        .groupBy("batch_no", "trait", "text")
        .count()
        .groupBy("batch_no", "trait", value.alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    # Both batch_sizes and each window partition have at most one row per batch.
    batch_sizes = (
        counts.filter("trait = 'status'")
        .groupBy("batch_no")
        .sum("count")
        .toDF("sized", "rows")
    )
    share = F.col("count") / F.col("rows")
    is_baseline = F.col("batch_no").isNull()
    baseline_share = F.sum(F.when(is_baseline, share).otherwise(0)).over(
        Window.partitionBy("trait", "value")
    )
    return (
        counts.join(
            broadcast_if_small(batch_sizes),
            F.col("batch_no").eqNullSafe(F.col("sized")),
        )
        .withColumn("excess", F.greatest(share - baseline_share, F.lit(0.0)))
        .filter(~is_baseline)
        .groupBy("batch_no", "trait")
        .agg(
            F.sum("excess").alias("drift"),
            F.max(F.struct("excess", "value"))["value"].alias("risen_value"),
        )
        .withColumn("passed", F.col("drift") <= tolerance)
    )


def order_id_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find ranges of missing order ids, so they can be requested from the producer."""
    shop = Shop(spark, source)
    ids = union_all(
        shop.table(name).select("order_id") for name in ("raw_orders", "order_batches")
    )
    return find_gaps(ids, "order_id")


def heavy_feed_keys(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter order and customer ids, such as those from retry loops and marketplaces.

    Lists every id in at least ``min_share`` of the rows. ``estimated_rows`` is currently exact.
    """
    heavy_hitters = find_frequent_values(
        Shop(spark, source).raw_orders, ["order_id", "customer_id"], min_share
    )
    return heavy_hitters.withColumnsRenamed(
        {"value": "key_id", "row_count": "estimated_rows"}
    )


def approx_distinct_keys(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers per month and overall, to monitor the resend rate.

    Stores one HyperLogLog sketch per month. The "all" row merges them without rereading the feed.
    """
    id_columns = {"distinct_orders": "order_id", "distinct_customers": "customer_id"}
    monthly = (
        Shop(spark, source)
        .raw_orders.groupBy(month_number(F.col("updated_at")).alias("period"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in id_columns.items()
            ),
        )
        .withColumn("period", month_label(F.col("period")))
    )
    monthly = Warehouse(spark, warehouse).replace("monthly_key_sketches", monthly)
    overall = monthly.agg(
        F.lit("all").alias("period"),
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in id_columns),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in id_columns}
    return monthly.unionByName(overall).withColumns(estimates)
