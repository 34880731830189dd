"""Helpers for holdout periods and evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.sources.warehouse import Transaction

log = logging.getLogger(__name__)


def max_date(df: DataFrame, date_col: str = "order_date") -> Column:
    """Return the latest date in a column as a literal, or null if there are no rows."""
    return F.lit(df.agg(F.max(date_col).cast("string")).first()[0]).cast("date")


def report_metrics(tx: Transaction, name: str, metrics_df: DataFrame) -> None:
    """Write one row of evaluation metrics to the ``<name>_quality`` table and log it."""
    saved_df = tx.replace(f"{name}_quality", metrics_df)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, saved_df.first().asDict())
