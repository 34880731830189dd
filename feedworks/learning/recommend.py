"""Recommend products that a customer has not bought yet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.learning.evaluation import max_date, report_metrics
from feedworks.model.shop import Shop
from feedworks.operators.joins import broadcast_if_small, union_all
from feedworks.session import get_shuffle_partitions
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

_OFFERS_PER_TASK = 2_000_000


def recommend_skus(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    top: int = 5,
    holdout_days: int = 90,
) -> DataFrame:
    """Store the products that each customer is most likely to buy for the first time.

    Trains on purchases made before the last ``holdout_days`` and measures the hit rate against
    first-time purchases in the holdout period.
    """
    shop = Shop(spark, source)
    customer_skus = (
        shop.dated_orders.dropna(subset="customer_id")
        .groupBy("customer_id", "sku")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("order_date"),
        )
    )
    purchases = materialize(shop.join_prices(customer_skus, "inner").drop("list_price"))
    is_holdout = F.datediff(max_date(purchases), "first_day") < holdout_days
    with Warehouse(spark, warehouse).transaction() as tx:
        stored = tx.replace(
            "sku_recommendations", recommend(purchases.filter(~is_holdout), top)
        )
        outcomes = (
            purchases.groupBy("customer_id")
            .agg(F.collect_list(F.when(is_holdout, F.col("sku"))).alias("tried"))
            .filter(F.size("tried") > 0)
            .join(stored, "customer_id")
            .groupBy("customer_id")
            .agg(
                F.max(F.array_contains("tried", F.col("sku")).cast("int")).alias("hit")
            )
        )
        metrics = outcomes.agg(
            F.count("*").alias("testable_customers"), F.avg("hit").alias("hit_rate")
        )
        report_metrics(tx, "sku_recommendations", metrics)
    return stored


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Rank each customer's unpurchased products from distinct (customer_id, sku, product_line) rows.

    A product's score is its share of purchases in its product line, times the number of products
    the customer bought from that line, plus its share of all purchases. The best candidates are
    therefore among the ``top`` + N most popular products in each of the customer's lines and
    overall, where N is the number they already bought there. Scoring only those candidates avoids
    a cross join of customers and products.

    A task holds all candidates for its customers while ranking them, so the partition count scales
    with the number of purchases and can exceed the session's shuffle partition setting.
    """
    line_window = Window.partitionBy("product_line")
    global_window = Window.partitionBy()
    popularity_order = (F.desc("count"), "sku")
    # These windows process one row per listed product, regardless of order volume.
    product_stats = materialize(
        purchases.groupBy("product_line", "sku")
        .count()
        .select(
            "sku",
            "product_line",
            (F.col("count") / F.sum("count").over(line_window)).alias("line_share"),
            (F.col("count") / F.sum("count").over(global_window)).alias("share"),
            F.row_number()
            .over(line_window.orderBy(*popularity_order))
            .alias("line_place"),
            F.row_number()
            .over(global_window.orderBy(*popularity_order))
            .alias("place"),
        )
    )
    product_stats = broadcast_if_small(product_stats)
    # Each purchase adds its own row, up to 1 + top candidates from its line and as many overall.
    max_candidates = purchases.count() * (1 + 2 * (1 + top))
    num_partitions = max(
        get_shuffle_partitions(purchases.sparkSession),
        math.ceil(max_candidates / _OFFERS_PER_TASK),
    )
    purchases = purchases.repartition(num_partitions, "customer_id")

    def get_top_products(rank_col: str, *group_cols: str) -> DataFrame:
        purchase_counts = purchases.groupBy("customer_id", *group_cols).agg(
            F.count("*").alias("owned")
        )
        ranks = F.explode(F.sequence(F.lit(1), F.col("owned").cast("int") + top))
        return purchase_counts.withColumn(rank_col, ranks).join(
            product_stats, [*group_cols, rank_col]
        )

    affinity_score = (F.col("owned") * F.col("line_share") + F.col("share")).alias(
        "score"
    )
    candidates = union_all(
        [
            get_top_products("line_place", "product_line").select(
                "customer_id", "sku", affinity_score
            ),
            get_top_products("place").select(
                "customer_id", "sku", F.col("share").alias("score")
            ),
            purchases.select("customer_id", "sku"),
        ]
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "sku")
    return (
        candidates.repartition(num_partitions, "customer_id")
        .groupBy("customer_id", "sku")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "customer_id", F.row_number().over(rank_window).alias("position"), "sku"
        )
        .filter(F.col("position") <= top)
    )
