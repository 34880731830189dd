"""Start a streaming query on an inbox that producers deliver files to.

CSV files arrive in ``<inbox>/order_files``. Order and customer records arrive as Parquet in
``<inbox>/order_batches`` and ``<inbox>/customer_batches``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedworks.sources.deliveries import require_feed
from feedworks.sources.files import join_uri
from feedworks.sources.tables import read_table
from feedworks.sources.warehouse import Warehouse
from feedworks.streaming import orders, revenue
from feedworks.streaming.inbox import read_arriving_files, read_inbox
from feedworks.streaming.sink import WarehouseSink

# Each query's start function and inputs. raw_customers is static; all other inputs are streams.
QUERIES = {
    "land_order_files": (orders.land_files, ["order_files"]),
    "drop_replays": (orders.drop_replays, ["order_batches"]),
    "latest_orders": (orders.keep_newest, ["order_batches"]),
    "hourly_feed_health": (orders.watch_health, ["order_batches"]),
    "stalled_orders": (orders.list_stalled, ["order_batches"]),
    "late_order_rows": (orders.route_late, ["order_batches"]),
    "enrich_orders": (
        orders.enrich,
        ["order_batches", "customer_batches", "raw_customers"],
    ),
    "customer_summary": (revenue.keep_summary, ["order_batches", "raw_customers"]),
    "tag_revenue": (revenue.keep_tag_revenue, ["order_batches", "customer_batches"]),
}


def follow(
    spark: SparkSession,
    query: str,
    inbox: str,
    warehouse: str,
    source: str | None = None,
    interval: str | None = None,
    restart: bool = False,
) -> StreamingQuery:
    """Start one of `QUERIES`, resuming from its last run or backfill in this warehouse, if any.

    Fails rather than overwrite another job's tables, unless ``restart`` is set.
    """

    def read_input(name: str) -> DataFrame:
        if name == "raw_customers":
            return read_table(spark, source or warehouse, name)
        require_feed(spark, join_uri(inbox, name))
        if name == "order_files":
            return read_arriving_files(spark, join_uri(inbox, name))
        # Never rate-limit the customer stream, since it must not lag behind the order stream.
        return read_inbox(spark, inbox, name, paced=name == "order_batches")

    start_query, inputs = QUERIES[query]
    if "order_files" in inputs:
        start_query = partial(start_query, folder=join_uri(inbox, "order_files"))
    sink = WarehouseSink(Warehouse(spark, warehouse), query, interval, restart)
    if sink.notes.get("backfilling"):
        raise FileExistsError(
            f"{warehouse} holds an unfinished backfill: run stream_{query} again"
        )
    return start_query(*map(read_input, inputs), sink)
