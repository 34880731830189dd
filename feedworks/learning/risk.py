"""Predict order cancellations and customer churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import total
from feedworks.functions.tags import distinct_tags
from feedworks.learning.classifier import RiskModel, compute_ranking_metrics
from feedworks.learning.evaluation import max_date, report_metrics
from feedworks.model.shop import Shop
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse


def predict_cancellation(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    holdout_days: int = 90,
) -> DataFrame:
    """Score the cancellation risk of open orders and of closed orders in the holdout period.

    Trains on completed or cancelled orders placed before the last ``holdout_days``, using SKU,
    product line, quantity, price and customer tags as features. Cancelled orders count as revenue,
    so the scores indicate how much revenue is at risk.
    """
    shop = Shop(spark, source)
    priced_orders = shop.join_prices(shop.dated_orders.dropna(subset="order_id"))
    status = F.col("status")
    numeric_cols = ["quantity", "price"]
    product_features = [
        F.concat_ws("=", F.lit(name), name) for name in ("sku", "product_line")
    ]
    tags = shop.current("tags").withColumn("tags", distinct_tags("tags"))
    examples = materialize(
        shop.join_customers(priced_orders, tags).select(
            "order_id",
            "order_date",
            status.isin("pending", "shipped").alias("is_open"),
            F.when(status.isin("completed", "cancelled"), status == "cancelled").alias(
                "label"
            ),
            F.concat(F.array(*product_features), F.coalesce("tags", F.array())).alias(
                "words"
            ),
            *(
                F.log1p(F.abs(F.col(name).cast("double"))).alias(name)
                for name in numeric_cols
            ),
        )
    )
    model = RiskModel("cancellation_model", numeric_cols, "words")
    is_recent = F.datediff(max_date(examples), "order_date") < holdout_days
    is_closed = F.col("label").isNotNull()
    kind = F.when(F.col("is_open"), "open").when(is_closed & is_recent, "holdout")
    with Warehouse(spark, warehouse).transaction() as tx:
        model.train(tx, examples.filter(is_closed & ~is_recent))
        scored = model.score(
            tx, examples.withColumn("kind", kind).dropna(subset="kind")
        )
        scored = scored.select(
            "order_id", "kind", F.col("label").alias("cancelled"), "risk"
        )
        stored = tx.replace("cancellation_risk", scored)
        report_metrics(
            tx, "cancellation_risk", compute_ranking_metrics(stored, "cancelled")
        )
    return stored


def predict_customer_lapse(
    spark: SparkSession, source: str, warehouse: str | None = None, quiet_days: int = 90
) -> DataFrame:
    """Score each customer's risk of placing no orders after a cutoff ``quiet_days`` ago.

    Training labels come from the period of the same length before the cutoff, which prevents data
    leakage. Orders after the cutoff are used only to determine which customers actually lapsed.
    """
    daily_counts = materialize(
        Shop(spark, source)
        .dated_orders.dropna(subset="customer_id")
        .groupBy("customer_id", "order_date")
        .count()
    )
    cutoff = F.date_sub(max_date(daily_counts), quiet_days)
    examples = _customer_order_stats(
        daily_counts.filter(F.col("order_date") <= cutoff),
        F.date_sub(cutoff, quiet_days),
    )
    model = RiskModel("lapse_model", list(_order_features()))
    with Warehouse(spark, warehouse).transaction() as tx:
        model.train(tx, examples.withColumnRenamed("lapsed", "label"))
        scored = model.score(tx, _customer_order_stats(daily_counts, cutoff))
        scored = scored.select(
            "customer_id", "prior_orders", "days_idle", "lapsed", "risk"
        )
        stored = tx.replace("lapse_risk", scored)
        report_metrics(tx, "lapse_risk", compute_ranking_metrics(stored, "lapsed"))
    return stored


def _customer_order_stats(daily_counts: DataFrame, cutoff: Column) -> DataFrame:
    """Compute each customer's order features as of the cutoff and flag those with no later orders."""
    age = F.datediff(cutoff, "order_date")
    prior_order_age = F.when(age >= 0, age)
    stats = daily_counts.groupBy("customer_id").agg(
        total(F.when(age >= 0, F.col("count"))).alias("prior_orders"),
        total(F.when(prior_order_age < 90, F.col("count"))).alias("recent_orders"),
        F.min(prior_order_age).alias("days_idle"),
        F.max(prior_order_age).alias("days_known"),
        (F.min(age) >= 0).alias("lapsed"),
    )
    return stats.filter(F.col("prior_orders") > 0).withColumns(_order_features())


def _order_features() -> dict[str, Column]:
    active_days = F.col("days_known") - F.col("days_idle") + 30
    missed_orders = F.col("days_idle") * F.col("prior_orders") / active_days
    measures = ("prior_orders", "recent_orders", "days_idle", "days_known")
    return {f"log_{name}": F.log1p(name) for name in measures} | {
        "log_missed_orders": F.log1p(missed_orders)
    }
