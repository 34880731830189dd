"""Deduplicate raw orders and parse their string columns into typed values.

The expressions are cached because incremental jobs request them once per batch, and building them
takes hundreds of calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.common import evaluate_once
from feedworks.functions.dates import parse_date
from feedworks.functions.money import parse_money
from feedworks.functions.text import normalize_or_null, normalize_text
from feedworks.operators.dedup import rank_prefix, highest_ranked

# The default for a missing status, and the statuses allowed after cleaning.
UNKNOWN_STATUS = "unknown"
ALLOWED_STATUSES = ("pending", "shipped", "completed", "cancelled", UNKNOWN_STATUS)

# The latest copy of an order is kept; the other columns break ties, in this order.
COPY_RANK = (
    "updated_at",
    "customer_id",
    "sku",
    "quantity",
    "price",
    "status",
    "order_date",
)

# Senders that re-send an order normally do so within this many hours.
RESEND_HOURS = 72


def copy_rank(required_cols: Iterable[str] = COPY_RANK) -> Column:
    """Build a ranking struct that includes ``required_cols``; the latest copy ranks highest."""
    return F.struct(*rank_prefix(COPY_RANK, required_cols))


def deduplicate_orders(
    copies: DataFrame, required_cols: Iterable[str] = COPY_RANK, /, **aggregates: Column
) -> DataFrame:
    """Return the latest raw row per order, plus aggregates over its copies.

    All rows with a null order_id are treated as one order.
    """
    return highest_ranked(copies, ["order_id"], copy_rank(required_cols), **aggregates)


def deduplicate(copies: DataFrame) -> DataFrame:
    """Build ``orders_deduped``: each order's latest copy, valid or not, without updated_at."""
    return deduplicate_orders(copies).drop("updated_at")


@cache
def parsed(name: str) -> Column:
    """Parse the raw quantity, price or order_date column. Unparseable values become null."""
    parsers = {
        "quantity": lambda quantity: quantity.try_cast("int"),
        "price": parse_money,
        "order_date": parse_date,
    }
    return parsers[name](F.col(name))


@cache
def is_usable() -> Column:
    """Check that a raw order has the valid quantity and price required for a line total."""
    return parsed("quantity").isNotNull() & parsed("price").isNotNull()


def rejection_reason() -> Column:
    """Return the reason a raw order is invalid, or null if it is valid."""
    return (
        F.when(F.col("quantity").isNull(), "missing_quantity")
        .when(F.col("price").isNull(), "missing_price")
        .when(parsed("quantity").isNull(), "bad_quantity")
        .when(parsed("price").isNull(), "bad_price")
    )


@cache
def clean_status(name: str = "status", blank_is_unknown: bool = False) -> Column:
    """Trim and lower-case a status. Nulls, and optionally blanks, become `UNKNOWN_STATUS`."""
    status = normalize_or_null(name) if blank_is_unknown else normalize_text(name)
    return F.coalesce(status, F.lit(UNKNOWN_STATUS))


def parse_orders(copies: DataFrame, blank_is_unknown: bool = False) -> DataFrame:
    """Parse and normalize raw orders and add ``line_total``, which is null for invalid rows.

    Unparseable values become null instead of failing the job. Only the quantity and price columns
    are required, and columns without a parsing rule pass through unchanged.
    """
    exprs = {
        "quantity": parsed("quantity"),
        "status": clean_status("status", blank_is_unknown),
        "order_date": parsed("order_date"),
    }
    return (
        copies.withColumn("price", evaluate_once(parsed("price")))
        .withColumns(
            {name: expr for name, expr in exprs.items() if name in copies.columns}
        )
        .withColumn("line_total", F.col("quantity") * F.col("price"))
    )


def clean(copies: DataFrame, blank_is_unknown: bool = False) -> DataFrame:
    """Apply `parse_orders` and drop rows without a valid quantity and price.

    Undated, zero, negative and cancelled orders are kept. Deduplicate first: an order whose latest
    copy is invalid must be dropped entirely.
    """
    return parse_orders(copies, blank_is_unknown).filter(
        F.col("line_total").isNotNull()
    )
