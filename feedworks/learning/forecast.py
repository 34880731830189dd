"""Forecast order volume as a baseline for monitoring feed volume."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import total
from feedworks.learning.evaluation import max_date, report_metrics
from feedworks.model.shop import Shop
from feedworks.operators.joins import union_all
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

# All periods are whole weeks so that weekdays are weighted equally.
_LEVEL_DAYS = 56
_SEASON_DAYS = 21
_YEAR_DAYS = 364


def forecast_daily_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast orders per day and product line for the last ``horizon_days``, from earlier days.

    The daily total is the recent level multiplied by a day-of-week factor and a seasonal factor
    from prior years. It is allocated to product lines by historical share. The factors and shares
    are estimated from the full history, using exponential decay with a one-year half-life.
    """
    shop = Shop(spark, source)
    prices_df = shop.table("sku_prices")
    daily_df = materialize(
        shop.dated_orders.groupBy("sku", "order_date")
        .count()
        .join(prices_df, "sku")
        .groupBy("product_line", "order_date")
        .agg(F.sum("count").alias("orders"))
    )
    forecast_start = F.date_sub(max_date(daily_df), horizon_days - 1)
    day_offset = F.datediff("order_date", forecast_start)
    history_df = daily_df.filter(day_offset < 0)
    daily_totals = dict(history_df.groupBy(day_offset).sum("orders").collect())
    weighted_total = sum(
        count * _recency_weight(offset) for offset, count in daily_totals.items()
    )
    forecast_totals = F.lit(
        [forecast_volume(daily_totals, offset) for offset in range(horizon_days)]
    )

    shares_df = (
        union_all([history_df, prices_df.select("product_line")])
        .groupBy("product_line")
        .agg(
            (
                total(F.col("orders") * _recency_weight(day_offset))
                / (weighted_total or 1)
            ).alias("share")
        )
    )
    forecast_df = (
        shares_df.select("*", F.posexplode(forecast_totals).alias("ahead", "volume"))
        .withColumn("order_date", F.date_add(forecast_start, "ahead"))
        .dropna(subset="order_date")
        .join(daily_df, ["order_date", "product_line"], "left")
        .select(
            "order_date",
            "product_line",
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            (F.col("share") * F.col("volume")).alias("forecast_orders"),
        )
    )
    with Warehouse(spark, warehouse).transaction() as tx:
        saved_df = tx.replace("order_forecast", forecast_df)
        absolute_error = F.abs(F.col("forecast_orders") - F.col("actual_orders"))
        metrics_df = saved_df.agg(
            total("actual_orders").alias("holdout_orders"),
            F.avg(absolute_error).alias("mean_absolute_error"),
        )
        report_metrics(tx, "order_forecast", metrics_df)
    return saved_df


def _recency_weight(day_offset):
    return 2.0 ** (day_offset / _YEAR_DAYS)


def forecast_volume(daily_totals: Mapping[int, int], day_offset: int) -> float:
    """Forecast orders at ``day_offset`` (0 is the first forecast day) from totals before day 0."""
    if not daily_totals:
        return 0.0
    history_days = np.arange(min(daily_totals), 0)
    counts = np.zeros(len(history_days))
    counts[list(daily_totals)] = list(daily_totals.values())

    def weighted_mean(days: np.ndarray, weight_days: np.ndarray | None = None) -> float:
        """Average counts, weighted by the recency of ``weight_days`` (default: each week's start)."""
        in_history = (days >= history_days[0]) & (days < 0)
        weights = (
            _recency_weight(days - days % 7 if weight_days is None else weight_days)
            * in_history
        )[in_history]
        return float(counts[days[in_history]] @ weights / (weights.sum() or 1))

    def safe_ratio(numerator: float, denominator: float) -> float:
        return numerator / denominator if numerator and denominator else 1.0

    # Offsets of the forecast start in each prior year that has enough preceding history.
    years = np.arange(-_YEAR_DAYS, history_days[0] + _SEASON_DAYS, -_YEAR_DAYS)[:, None]
    level_window = np.arange(-_LEVEL_DAYS, 0)
    season_window = day_offset + np.arange(_SEASON_DAYS) - _SEASON_DAYS // 2
    weekday_factor = safe_ratio(
        weighted_mean(history_days[(day_offset - history_days[0]) % 7 :: 7]),
        weighted_mean(history_days),
    )
    seasonal_factor = safe_ratio(
        weighted_mean(years + season_window, years),
        weighted_mean(years + level_window, years),
    )
    return weighted_mean(level_window) * weekday_factor * seasonal_factor
