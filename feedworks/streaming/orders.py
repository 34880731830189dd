"""Streaming queries over order files and order records. None of them drops late data."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.functions.common import constant_map
from feedworks.functions.dates import hour_start, seconds_between
from feedworks.model import customers, orders
from feedworks.operators.joins import prefilter_by_keys, union_all
from feedworks.operators.ordering import with_running_aggregates
from feedworks.operators.ranges import covering_ranges
from feedworks.operators.skew import detect_skewed_keys
from feedworks.plans import landing
from feedworks.schemas import ORDER
from feedworks.session import get_shuffle_partitions
from feedworks.sources import csv_feed, deliveries
from feedworks.sources.upserts import KeyedTable
from feedworks.sources.warehouse import Transaction
from feedworks.streaming.sink import WarehouseSink

DISTINCT_COPIES = "distinct_order_copies"
LATEST_COPIES = KeyedTable("newest_order_copies", "order_id")
HOURLY_HEALTH = KeyedTable("hourly_feed_health", "hour_start")
PENDING_ORDERS = KeyedTable("pending_orders", "order_id")
STALLED_ORDERS = "stalled_orders"
ON_TIME_COPIES = "on_time_order_copies"
LATE_COPIES = "late_order_copies"
CUSTOMER_ARRIVALS = "customer_arrivals"
ENRICHED_COPIES = "enriched_order_copies"


def land_files(
    files: DataFrame, sink: WarehouseSink, folder: str | None = None
) -> StreamingQuery:
    """Append records from delivered CSV files to ``raw_orders``, quarantining invalid lines.

    The stream contains either one row per file, as in an archive, or the `deliveries.text_lines`
    of the plain files in ``folder``. Empty files yield no lines and are found by listing the folder.
    """

    def ingest_batch(tx: Transaction, batch_df: DataFrame) -> None:
        batch_files = batch_df.select("file_id", "object_key").distinct()
        if folder is None:
            read_lines = partial(
                deliveries.split_bodies,
                batch_df,
                tasks=get_shuffle_partitions(tx.spark),
            )
        else:
            ingested_files = (
                tx.read(landing.INGESTED_FILES["raw_orders"]) if tx.names() else None
            )
            empty_files = deliveries.Feed(
                tx.spark, folder, ingested_files
            ).files.filter(F.col("size_bytes") == 0)
            read_lines = partial(
                deliveries.number_lines,
                deliveries.with_places(batch_df),
                files=empty_files,
            )
            batch_files = batch_files.union(empty_files.select(*batch_files.columns))
        columns = ["file_id", "line_no", *ORDER.names]
        landing.store_orders(
            tx,
            csv_feed.read_records(read_lines, ORDER),
            batch_files,
            columns,
            replace=False,
        )

    return sink.start(files, ingest_batch, ["raw_orders", landing.QUARANTINED_LINES])


def drop_replays(copies: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Append each distinct order record once, no matter how often or how late it is replayed.

    ``dropDuplicates`` would send every duplicate of a heavily replayed record to one task. Partial
    aggregation collapses them before the shuffle. A record is new if it was first and last seen in
    the same micro-batch.
    """
    batch_timestamp = F.unix_millis(F.current_timestamp())
    deduplicated_df = (
        copies.withColumn("increment", batch_timestamp)
        .groupBy(*ORDER.names)
        .agg((F.min("increment") == F.max("increment")).alias("is_new"))
    )

    def append_new_records(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append(DISTINCT_COPIES, batch_df.filter("is_new").drop("is_new"))

    return sink.start(deduplicated_df, append_new_records, [DISTINCT_COPIES], "update")


def keep_newest(copies: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Upsert the latest record for each order, with the number of records seen."""
    latest_df = orders.deduplicate_orders(copies, copies=F.count("*"))
    return sink.start(latest_df, LATEST_COPIES.upsert, [LATEST_COPIES.name], "update")


def watch_health(copies: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Upsert volume, data quality counts and maximum delivery delay per hour of ``updated_at``."""
    delay = F.floor(seconds_between(F.col("updated_at"), F.col("received_at"))).cast(
        "bigint"
    )
    hour = hour_start(F.coalesce("updated_at", "received_at")).alias("hour_start")
    hourly_df = copies.groupBy(hour).agg(
        F.count("*").alias("row_count"),
        F.count_if(~orders.is_usable()).alias("unusable_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )
    return sink.start(hourly_df, HOURLY_HEALTH.upsert, [HOURLY_HEALTH.name], "update")


def list_stalled(
    copies: DataFrame, sink: WarehouseSink, hours: int = orders.RESEND_HOURS
) -> StreamingQuery:
    """Maintain a table of orders whose latest record is "pending" and more than ``hours`` old.

    Idle time is measured against the maximum ``updated_at`` seen. Advancing it changes every
    order's idle time, so each micro-batch rebuilds the table, reading only the pending orders.
    """

    def update_stalled_orders(tx: Transaction, batch_df: DataFrame) -> None:
        updates_df = batch_df.select("order_id", "customer_id", "updated_at", "status")
        written_df = PENDING_ORDERS.upsert(
            tx, updates_df, deleted=orders.clean_status() != "pending"
        )
        _update_max_event_time(tx, written_df.agg(F.max("updated_at")).first()[0])
        idle_seconds = seconds_between(
            F.col("updated_at"), _timestamp_ntz_literal(_get_max_event_time(tx))
        )
        stalled_df = (
            tx.read(PENDING_ORDERS.name)
            .filter(idle_seconds > hours * 3600)
            .drop("status")
        )
        idle_hours = F.floor(idle_seconds / 3600).cast("bigint")
        tx.replace(STALLED_ORDERS, stalled_df.withColumn("idle_hours", idle_hours))

    latest_df = orders.deduplicate_orders(
        copies.dropna(subset=["order_id", "updated_at"]), ["status"]
    )
    return sink.start(
        latest_df,
        update_stalled_orders,
        [PENDING_ORDERS.name, STALLED_ORDERS],
        "update",
    )


def route_late(
    copies: DataFrame, sink: WarehouseSink, hours: int = orders.RESEND_HOURS
) -> StreamingQuery:
    """Route each order record to the on-time table or the late table.

    A record is late if its ``updated_at`` is null or before its batch's watermark (``horizon``),
    which is the maximum ``updated_at`` of earlier batches minus ``hours``. Spark's built-in
    watermark is not used because it would drop late rows. Batches must arrive in order.
    """

    def route_batch(tx: Transaction, batch_df: DataFrame) -> None:
        watermarks = {}
        max_times_df = batch_df.groupBy("batch_no").agg(F.max("updated_at"))
        for batch_no, max_event_time in sorted(max_times_df.collect()):
            # A source batch that spans several micro-batches keeps its initial watermark.
            if tx.progress.get("batch_no") != batch_no:
                watermark = (
                    _get_max_event_time(tx)
                    and (_get_max_event_time(tx) - timedelta(hours=hours)).isoformat()
                )
                tx.progress |= {"batch_no": batch_no, "horizon": watermark}
            watermarks[batch_no] = tx.progress["horizon"]
            _update_max_event_time(tx, max_event_time)
        watermark = constant_map(watermarks).cast("map<int,timestamp_ntz>")[
            F.col("batch_no")
        ]
        df = batch_df.withColumn("horizon", watermark)
        is_late = F.col("updated_at").isNull() | (
            F.col("updated_at") < F.col("horizon")
        )
        target_table = F.when(is_late, LATE_COPIES).otherwise(ON_TIME_COPIES)
        tx.route(
            df, target_table, dict.fromkeys([ON_TIME_COPIES, LATE_COPIES], df.columns)
        )

    return sink.start(copies, route_batch, [ON_TIME_COPIES, LATE_COPIES])


def enrich(
    copies: DataFrame, records: DataFrame, known: DataFrame, sink: WarehouseSink
) -> StreamingQuery:
    """Clean each valid order record and append it with the customer version as of its arrival.

    ``known`` is a static table of the initial customer records. The customer stream ``records`` may
    run ahead of the order stream, but must not deliver a record later than an order received
    after it.
    """

    def to_customer_events(df: DataFrame, received_at: Column) -> DataFrame:
        record = customers.record_rank(["name"]).alias("record")
        return customers.drop_null_customer_ids(df).select(
            "customer_id", received_at, record
        )

    def enrich_batch(tx: Transaction, batch_df: DataFrame) -> None:
        is_order = F.col("record").isNull()
        customer_events = batch_df.filter(~is_order).select(
            "customer_id", "received_at", "record"
        )
        if CUSTOMER_ARRIVALS not in tx.names():
            initial_df = customers.current_fields(known, "record_version", "name")
            customer_events = customer_events.union(
                to_customer_events(initial_df, _timestamp_ntz_literal(None))
            )
        tx.append(
            CUSTOMER_ARRIVALS, customer_events.sortWithinPartitions("customer_id")
        )
        # Customer records have a null "place", so they sort before orders received at the same time.
        orders_df = batch_df.filter(is_order).withColumn(
            "place", F.monotonically_increasing_id()
        )
        history_df = tx.read(CUSTOMER_ARRIVALS).filter(
            covering_ranges(orders_df, "customer_id")
        )
        timeline_df = union_all(
            [orders_df, prefilter_by_keys(history_df, orders_df, "customer_id")]
        )
        as_of_df = with_running_aggregates(
            timeline_df,
            ["received_at", "place", "record"],
            detect_skewed_keys(timeline_df, ["customer_id"]),
            maxima={"current": F.col("record")},
        )
        enriched_df = as_of_df.filter(is_order).select(
            *columns,
            F.col("current").isNotNull().alias("matched"),
            "current.record_version",
            "current.name",
        )
        tx.append(ENRICHED_COPIES, enriched_df)

    columns = ["order_id", "customer_id", "received_at", "status", "line_total"]
    cleaned_df = orders.clean(copies).select(*columns)
    events_df = union_all(
        [cleaned_df, to_customer_events(records, F.col("received_at"))]
    )
    return sink.start(events_df, enrich_batch, [CUSTOMER_ARRIVALS, ENRICHED_COPIES])


def _get_max_event_time(tx: Transaction) -> datetime | None:
    """Return the maximum ``updated_at`` the query has seen, which is committed with its tables."""
    return (
        datetime.fromisoformat(tx.progress["clock"]) if "clock" in tx.progress else None
    )


def _update_max_event_time(tx: Transaction, event_time: datetime | None) -> None:
    if event_time is not None:
        tx.progress["clock"] = max(
            event_time, _get_max_event_time(tx) or event_time
        ).isoformat()


def _timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
