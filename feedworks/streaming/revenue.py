"""Incrementally update revenue tables from streams of out-of-order record versions.

Spark cannot aggregate the output of a streaming aggregation whose rows are updated, so the latest
order versions and the totals are materialized as tables and updated together by `model.accounts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.model import accounts
from feedworks.operators.joins import union_all
from feedworks.schemas import CUSTOMER, ORDER
from feedworks.sources.warehouse import Transaction
from feedworks.streaming.sink import WarehouseSink

_SUMMARY_TABLES = [accounts.COUNTED_COPIES.name, accounts.SUMMARY.name]


def keep_summary(
    copies: DataFrame, known: DataFrame, sink: WarehouseSink
) -> StreamingQuery:
    """Update ``customer_order_summary`` from an order stream, with names from a static table."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        customers_df = known.limit(0) if accounts.SUMMARY.exists(tx) else known
        accounts.update_summary(tx, batch_df, customers_df)

    return sink.start(copies, process_batch, _SUMMARY_TABLES)


def keep_tag_revenue(
    copies: DataFrame, records: DataFrame, sink: WarehouseSink
) -> StreamingQuery:
    """Update ``tag_revenue`` as either order versions or customer records arrive."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        is_order = F.col("is_copy").isNotNull()
        accounts.update_tag_revenue(
            tx, batch_df.filter(is_order), batch_df.filter(~is_order)
        )

    flagged_orders_df = copies.select(*ORDER.names, F.lit(True).alias("is_copy"))
    events_df = union_all([flagged_orders_df, records.select(*CUSTOMER.names)])
    return sink.start(
        events_df, process_batch, [*_SUMMARY_TABLES, accounts.TAG_REVENUE.name]
    )
