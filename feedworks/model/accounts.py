"""Incrementally update revenue per customer and per tag as orders and customer records arrive.

Each increment processes only the orders and customers it references, and writes only changed rows.
The same logic handles the initial load, a backlog of batches and streaming.

Each stored row has a hidden ``_account`` struct holding its aggregation state: a count of
``entries`` (a customer's orders or a tag's occurrences), their exact ``amounts`` and, for a
customer, the latest ``record``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions import exact_sums
from feedworks.functions.common import total
from feedworks.model import customers, orders, revenue
from feedworks.operators.joins import union_all
from feedworks.operators.layers import BATCH
from feedworks.sources.upserts import KeyedTable
from feedworks.sources.warehouse import Transaction

# The copy of each order currently included in the totals, stored so its amount can be retracted.
COUNTED_COPIES = KeyedTable("counted_order_copies", "order_id")
# Also retains the records of customers without orders, since their orders may arrive later.
SUMMARY = KeyedTable("customer_order_summary", "customer_id", remembers_deleted=True)
TAG_REVENUE = KeyedTable("tag_revenue", "tag")

_COUNTED_COLUMNS = ("order_id", "customer_id", "sku", "quantity", "price", "updated_at")

# Emit two signed rows per changed order: add its latest copy and retract the one it replaced.
_ORDER_LINES = """
    stack(2,
         1, customer_id,           quantity,           price,
        -1, _replaced.customer_id, _replaced.quantity, _replaced.price
    ) AS (sign, customer_id, quantity, price)
"""

# Emit two signed rows per changed customer: add their new tag contribution and retract the old one.
_CUSTOMER_LINES = """
    stack(2,
         1, _account.entries, _account.amounts, _account.record.tags,
        -1, _before.entries,  _before.amounts,  _before.tags
    ) AS (sign, order_count, amounts, tags)
"""


def update_summary(
    tx: Transaction, copies: DataFrame, records: DataFrame, with_tags: bool = False
) -> DataFrame:
    """Apply raw order copies and customer records to the stored ``customer_order_summary``.

    Either may arrive first. Returns the changed rows. ``with_tags`` also stores each record's
    tags, and saves each row's previous tag contribution in ``_before``.
    """
    batch_cols = _batch_columns(copies)
    copies_df = copies.select(*_COUNTED_COLUMNS, *batch_cols)
    latest_df = COUNTED_COPIES.keep_newest(
        tx, copies_df, orders.copy_rank(_COUNTED_COLUMNS)
    )
    signed_df = latest_df.selectExpr("order_id", *batch_cols, _ORDER_LINES).filter(
        "price IS NOT NULL"
    )
    signed_df = signed_df.withColumn("customer_id", revenue.account_id())
    band = exact_sums.band("line_total").alias("band")
    deltas_df = (
        orders.clean(signed_df)
        .groupBy("customer_id", *batch_cols, band)
        .agg(
            F.expr("sum(sign) FILTER (WHERE order_id IS NOT NULL)").alias("entries"),
            exact_sums.band_sum("line_total", "sign").alias("amount"),
        )
    )

    rank = customers.record_rank(["tags" if with_tags else "name"])
    ranked_df = customers.drop_null_customer_ids(records).select(
        "customer_id", *batch_cols, rank.alias("record")
    )
    updated_df = SUMMARY.revise(
        tx,
        union_all([deltas_df, ranked_df]),
        change=F.struct(*_delta_aggregates(), F.max("record").alias("record")),
        stored=F.col("_account"),
        combine=lambda state, change: F.struct(
            *_apply_delta(state, change),
            F.greatest(state.record, change.record).alias("record"),
        ),
        keys=signed_df.select("customer_id").union(ranked_df.select("customer_id")),
    )
    columns = {
        "name": F.col("after.record.name"),
        "order_count": F.col("after.entries"),
        "total_revenue": exact_sums.value("after.amounts"),
        "_account": F.col("after"),
    }
    if with_tags:
        columns["_before"] = F.struct(
            "before.entries", "before.amounts", "before.record.tags"
        )
    upserts_df = updated_df.withColumns(columns).drop("before", "after")
    return SUMMARY.upsert(tx, upserts_df, deleted=F.col("order_count") < 1)


def update_tag_revenue(
    tx: Transaction, copies: DataFrame, records: DataFrame
) -> DataFrame:
    """Run `update_summary`, then reattribute changed customers' revenue from old to new tags.

    Returns the changed rows of ``tag_revenue``.
    """
    batch_cols = _batch_columns(copies)
    signed_df = (
        update_summary(tx, copies, records, with_tags=True)
        .selectExpr(*batch_cols, _CUSTOMER_LINES)
        .filter("order_count > 0")
        .withColumn("tag", F.explode("tags"))
        .filter("tag <> ''")
    )
    deltas_df = (
        signed_df.select("*", F.posexplode_outer("amounts").alias("band", "amount"))
        .groupBy("tag", *batch_cols, "band")
        .agg(
            F.expr("sum(sign) FILTER (WHERE coalesce(band, 0) = 0)").alias("entries"),
            exact_sums.merge_band_sums("amount", "sign").alias("amount"),
        )
    )
    updated_df = TAG_REVENUE.revise(
        tx,
        deltas_df,
        change=F.struct(*_delta_aggregates()),
        stored=F.col("_account"),
        combine=lambda state, change: F.struct(*_apply_delta(state, change)),
        keys=signed_df,
    )
    amount = exact_sums.value("after.amounts").alias("revenue")
    upserts_df = updated_df.select(
        "tag", *batch_cols, amount, F.col("after").alias("_account")
    )
    return TAG_REVENUE.upsert(tx, upserts_df, deleted=F.col("_account.entries") < 1)


def _batch_columns(df: DataFrame) -> list[str]:
    """Return the batch column name in a list, or an empty list if ``df`` has no such column."""
    return [BATCH] if BATCH in df.columns else []


def _delta_aggregates() -> list[Column]:
    """Return aggregates that combine a key's deltas, one per magnitude band, into state fields."""
    amounts = exact_sums.collect_band_sums("band", "amount")
    return [total("entries").alias("entries"), amounts.alias("amounts")]


def _apply_delta(state: Column, change: Column) -> list[Column]:
    """Return the state fields after applying ``change``. The prior ``state`` may be null."""
    return [
        (F.coalesce(state.entries, F.lit(0)) + change.entries).alias("entries"),
        exact_sums.added(state.amounts, change.amounts).alias("amounts"),
    ]
