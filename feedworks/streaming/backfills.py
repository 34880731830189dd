"""Run each streaming query over stored tables to backfill its output or test checkpoint recovery.

The input is split into ``increments`` parts. The query stops after each and resumes from its
checkpoint, and every job returns its final table. Progress is stored in the warehouse: an
interrupted job resumes when rerun, and `live.follow` continues from a completed one. With
``restart``, a job starts from scratch and overwrites its tables, even if another job wrote them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.model import accounts
from feedworks.sources.tables import read_table
from feedworks.sources.warehouse import Warehouse
from feedworks.streaming import orders, revenue
from feedworks.streaming.inbox import replay
from feedworks.streaming.sink import WarehouseSink

INCREMENTS = 3


def _increment_by_hash(increments: int, *columns: str) -> Column:
    """Assign rows to increments by hash, so that versions can arrive out of order."""
    return F.pmod(F.xxhash64(*columns), F.lit(increments))


def _increment_by_arrival(spark: SparkSession, source: str, increments: int) -> Column:
    """Assign rows to increments by approximate ``received_at`` quantiles of the order batches."""
    fractions = [step / increments for step in range(1, increments + 1)]
    batches_df = read_table(spark, source, "order_batches")
    quantiles_df = batches_df.select(
        F.percentile_approx("received_at", fractions, 100).cast("array<string>")
    )
    bounds = [
        F.lit(quantile).cast("timestamp_ntz")
        for quantile in (quantiles_df.first()[0] or [])[:-1]
    ]
    return sum(
        ((F.col("received_at") > bound).cast("int") for bound in bounds), F.lit(0)
    )


def stream_land_order_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Ingest each line of arriving order files exactly once, with its file ID and line number.

    Use this for feeds that cannot wait for the next full run. Lines are validated as in
    `load_orders_csv`, and an increment's valid and rejected lines are appended in one commit.
    """
    store = Warehouse(spark, warehouse)
    sink = WarehouseSink(store, "land_order_files", restart=restart)
    replay(
        source,
        sink,
        {"order_files": _increment_by_hash(increments, "file_id")},
        orders.land_files,
    )
    return store.read("raw_orders")


def stream_drop_replays(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Deduplicate order records, emitting each once no matter how often it is replayed.

    This prevents double processing downstream. Records are duplicates if all eight order columns
    match, and they are detected no matter how late they arrive.
    """
    store = Warehouse(spark, warehouse)
    increment_id = _increment_by_arrival(spark, source, increments)
    sink = WarehouseSink(store, "drop_replays", restart=restart)
    replay(source, sink, {"order_batches": increment_id}, orders.drop_replays)
    return store.read(orders.DISTINCT_COPIES)


def stream_latest_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Maintain the latest record and the record count for each order from out-of-order input.

    This is the streaming equivalent of `orders_deduped`. A late, older record never replaces a
    newer one, and only the orders present in an increment are written.
    """
    store = Warehouse(spark, warehouse)
    increment_id = _increment_by_hash(increments, "order_id", "updated_at")
    sink = WarehouseSink(store, "latest_orders", restart=restart)
    replay(source, sink, {"raw_orders": increment_id}, orders.keep_newest)
    return store.read(orders.LATEST_COPIES.name)


def stream_hourly_feed_health(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Track hourly volume, data quality and delivery delay for the order feed.

    Producer failures surface within the hour. Rows are grouped by event time, falling back to
    arrival time, and a late row updates the hour it belongs to.
    """
    store = Warehouse(spark, warehouse)
    increment_id = _increment_by_arrival(spark, source, increments)
    sink = WarehouseSink(store, "hourly_feed_health", restart=restart)
    replay(source, sink, {"order_batches": increment_id}, orders.watch_health)
    return store.read(orders.HOURLY_HEALTH.name)


def stream_stalled_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Maintain a table of orders that have been pending for more than 72 hours.

    These need follow-up, since no further update is expected. Age is measured against the feed's
    maximum event time, and an order is removed when a newer record for it arrives.
    """
    store = Warehouse(spark, warehouse)
    increment_id = _increment_by_arrival(spark, source, increments)
    sink = WarehouseSink(store, "stalled_orders", restart=restart)
    replay(source, sink, {"order_batches": increment_id}, orders.list_stalled)
    return store.read(orders.STALLED_ORDERS)


def stream_late_order_rows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Route records behind the 72-hour watermark to a late table, and count both outputs per batch.

    Consumers of the main table can then finalize a period after three days, and no data is lost.
    Each batch is one increment. Rows with no timestamp also go to the late table.
    """
    store = Warehouse(spark, warehouse)
    sink = WarehouseSink(store, "late_order_rows", restart=restart)
    replay(source, sink, {"order_batches": F.col("batch_no")}, orders.route_late)
    on_time_df = store.read(orders.ON_TIME_COPIES).withColumn("on_time", F.lit(True))
    late_df = store.read(orders.LATE_COPIES).withColumn("on_time", F.lit(False))
    missing_timestamp = F.col("updated_at").isNull()
    return (
        on_time_df.unionByName(late_df)
        .groupBy("batch_no", "horizon")
        .agg(
            F.count_if("on_time").alias("on_time_rows"),
            F.count_if(~F.col("on_time") & ~missing_timestamp).alias("late_rows"),
            F.count_if(missing_timestamp).alias("untimed_rows"),
        )
    )


def stream_enrich_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Clean each order record and enrich it with the customer version as of its arrival.

    This is a point-in-time join, so later customer versions never change a row.
    Invalid records are dropped and duplicates are kept.
    """
    store = Warehouse(spark, warehouse)
    increment_id = _increment_by_arrival(spark, source, increments)
    start_query = partial(
        orders.enrich, known=read_table(spark, source, "raw_customers")
    )
    sink = WarehouseSink(store, "enrich_orders", restart=restart)
    replay(
        source,
        sink,
        {"order_batches": increment_id, "customer_batches": increment_id},
        start_query,
    )
    return store.read(orders.ENRICHED_COPIES)


def stream_customer_summary(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Maintain order counts and revenue per customer from a stream of order updates.

    A newer record retracts the contribution of the one it replaces. After every increment, the
    table matches the output of `customer_order_summary` for the records received so far.
    """
    store = Warehouse(spark, warehouse)
    increment_id = _increment_by_hash(increments, "order_id", "updated_at")
    start_query = partial(
        revenue.keep_summary, known=read_table(spark, source, "raw_customers")
    )
    sink = WarehouseSink(store, "customer_summary", restart=restart)
    replay(source, sink, {"raw_orders": increment_id}, start_query)
    return store.read(accounts.SUMMARY.name)


def stream_tag_revenue(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    increments: int = INCREMENTS,
    restart: bool = False,
) -> DataFrame:
    """Maintain revenue per tag from streams of order records and customer versions.

    Orders may arrive before their customer's record, and all of a customer's revenue is
    reattributed when their tags change. After every increment, the table matches the output of
    `tag_revenue` for the records received so far.
    """
    store = Warehouse(spark, warehouse)
    increment_ids = {
        "raw_orders": _increment_by_hash(increments, "order_id", "updated_at"),
        "raw_customers": _increment_by_hash(
            increments, "customer_id", "record_version"
        ),
    }
    sink = WarehouseSink(store, "tag_revenue", restart=restart)
    replay(source, sink, increment_ids, revenue.keep_tag_revenue)
    return store.read(accounts.TAG_REVENUE.name)
