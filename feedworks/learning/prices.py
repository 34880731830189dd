"""Impute missing order prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.common import evaluate_once
from feedworks.learning.evaluation import report_metrics
from feedworks.model import orders
from feedworks.model.shop import Shop
from feedworks.operators.joins import salted_join
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

# Ratio between consecutive bin edges of the log-scale histogram used to approximate medians.
_PRICE_BIN_RATIO = 1.001


def estimate_missing_prices(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Impute missing and unparseable prices to quantify the revenue dropped during cleaning.

    The estimate is the product's median price, ignoring SKU case and padding, or the global median
    for an unseen product. Priced orders whose id is divisible by 5 form the holdout set used to
    measure error. Estimates are written to a separate table, never to ``clean_orders``.
    """
    price = F.col("actual_price")
    split = (
        F.when(price.isNull(), "missing")
        .when((price > 0) & (F.col("order_id") % 5 == 0), "holdout")
        .when(price > 0, "training")
    )
    orders_df = materialize(
        Shop(spark, source)
        .newest("order_id", "sku", "price")
        .dropna(subset="order_id")
        .select(
            "order_id",
            F.upper(F.trim("sku")).alias("product"),
            evaluate_once(orders.parsed("price")).alias("actual_price"),
        )
        .withColumn("kind", split)
    )
    train_df = orders_df.filter("kind = 'training'")
    inference_df = orders_df.filter("kind <> 'training'")
    with Warehouse(spark, warehouse).transaction() as tx:
        medians_df = tx.replace("typical_prices", _median_prices(train_df))
        global_median = medians_df.filter("is_overall").select("typical_price").scalar()
        estimate = F.coalesce("typical_price", global_median)
        product_medians_df = medians_df.filter("NOT is_overall")
        estimates_df = salted_join(
            inference_df,
            product_medians_df,
            detect_skewed_keys(inference_df, ["product"]),
            "order_id",
        )
        estimates_df = estimates_df.select(
            "order_id", "kind", price, estimate.alias("estimated_price")
        )
        saved_df = tx.replace("price_estimates", estimates_df)
        relative_error = F.abs(F.col("estimated_price") - price) / price
        metrics_df = saved_df.agg(
            F.count(relative_error).alias("holdout_rows"),
            F.percentile_approx(relative_error, 0.5, 1000).alias(
                "median_relative_error"
            ),
        )
        report_metrics(tx, "price_estimates", metrics_df)
    return saved_df


def _median_prices(train_df: DataFrame) -> DataFrame:
    """Compute each product's median as ``typical_price``, plus a global row flagged ``is_overall``.

    Binning prices bounds the window partition size for high-volume products. Unlike a quantile
    sketch, it also gives the same median regardless of how the orders are partitioned.
    """
    price_bin = F.floor(F.log(_PRICE_BIN_RATIO, "actual_price")).alias("step")
    histogram_df = train_df.groupBy("product", price_bin).agg(
        F.count("*").alias("orders"), F.min("actual_price").alias("price")
    )
    histogram_df = histogram_df.groupingSets(
        [("product", "step"), ("step",)], "product", "step"
    ).agg(
        (F.grouping("product") == 1).alias("is_overall"),
        F.sum("orders").alias("orders"),
        F.min("price").alias("price"),
    )
    window = Window.partitionBy("product", "is_overall")
    at_or_above_median = 2 * F.sum("orders").over(window.orderBy("step")) >= F.sum(
        "orders"
    ).over(window)
    return (
        histogram_df.withColumn("price", F.when(at_or_above_median, F.col("price")))
        .groupBy("product", "is_overall")
        .agg(F.min("price").alias("typical_price"))
    )
