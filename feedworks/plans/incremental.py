"""Apply incremental batches to stored tables, in order and exactly once.

Each batch's writes and its checkpoint are committed atomically. A job can therefore stop at any
point and be rerun on the same warehouse, even if more batches have arrived in the meantime.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.model import accounts, customers, orders
from feedworks.operators.joins import union_all
from feedworks.operators.layers import BATCH, DELETED, merge_layers
from feedworks.session import run_concurrently
from feedworks.sources.backlog import Backlog
from feedworks.sources.batches import has_changed, list_deliveries, require_deliveries
from feedworks.sources.tables import fingerprint, read_table
from feedworks.sources.upserts import KeyedTable, with_batch
from feedworks.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Each feed's base table and incremental batch table.
ORDERS = ("raw_orders", "order_batches")
CUSTOMERS = ("raw_customers", "customer_batches")

LATEST_ORDERS = KeyedTable("latest_orders", "order_id")
CURRENT_CUSTOMERS = KeyedTable("current_customers", "customer_id")
TAG_REVENUE_VERSIONS = "tag_revenue_editions"

# Maximum number of pending batches processed per read of the stored tables.
BATCHES_PER_READ = 12


def apply_batches(
    source: str,
    warehouse: Warehouse,
    job: str,
    feeds: Sequence[tuple[str, str]],
    apply: Callable[..., object],
    batches_per_read: int = BATCHES_PER_READ,
    in_order: bool = False,
) -> None:
    """Call ``apply(tx, *rows)``, with one DataFrame per feed, on data the job has not yet applied.

    The feeds' base tables are loaded first, then pending batches are committed one at a time in
    ascending order. Reading the stored tables costs far more than processing a batch, so ``apply``
    gets up to ``batches_per_read`` batches in one `Backlog`, each row tagged with its `BATCH`.

    Progress is tracked per feed, so the feeds of a batch may arrive separately. The job does a full
    rebuild if a base table or an applied delivery has changed, or if ``in_order`` is set and a
    batch arrives after a higher-numbered one was applied.
    """
    if batches_per_read < 1:
        raise ValueError("batches_per_read must be at least 1")
    spark = warehouse.spark
    initial_tx = warehouse.begin(job)
    base_tables, batch_tables = zip(*feeds)
    available, *base_fingerprints = run_concurrently(
        spark,
        partial(list_deliveries, spark, source, batch_tables),
        *(partial(fingerprint, spark, source, table) for table in base_tables),
    )
    applied = set(map(tuple, initial_tx.progress.get("deliveries", ())))
    has_late_batch = (
        in_order
        and applied
        and any(delivery[0] < max(applied)[0] for delivery in available - applied)
    )
    # A job that appends to its own base table changes that table's fingerprint itself.
    stored_fingerprints = [
        fingerprint(spark, warehouse.location, table)
        for table in base_tables
        if table in initial_tx.names()
    ]
    is_base_unchanged = base_fingerprints in (
        initial_tx.progress.get("started_from"),
        stored_fingerprints,
    )
    if not is_base_unchanged or has_late_batch or has_changed(applied, available):
        require_deliveries(applied, available, job)
        applied = set()
        with warehouse.transaction(job, restart=True) as tx:
            apply(tx, *(read_table(spark, source, table) for table in base_tables))
            tx.progress = {
                "started_from": base_fingerprints,
                "batches": [],
                "deliveries": [],
            }
        log.info("%s: stored the starting tables", job)

    def read_pending_rows(table: str, batches: list[int]) -> DataFrame:
        batch_numbers = [
            delivery[0]
            for delivery in available - applied
            if delivery[1] == table and delivery[0] in batches
        ]
        df = read_table(spark, source, table).filter(
            F.col("batch_no").isin(batch_numbers)
        )
        return df.withColumnRenamed("batch_no", BATCH).drop("received_at")

    pending = sorted({batch_no for batch_no, *_ in available - applied})
    for offset in range(0, len(pending), batches_per_read):
        backlog = Backlog(
            warehouse.begin(job), pending[offset : offset + batches_per_read]
        )
        apply(
            backlog,
            *(read_pending_rows(table, backlog.batches) for table in batch_tables),
        )
        for batch_no in backlog.batches:
            backlog.admit(batch_no)
            applied |= {delivery for delivery in available if delivery[0] == batch_no}
            backlog.progress["deliveries"] = sorted(applied)
            backlog.progress["batches"] = sorted({delivery[0] for delivery in applied})
            warehouse.commit(backlog)
            log.info("%s: applied batch %d", job, batch_no)


def append_order_batches(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Append each delivery to the raw order table exactly once, without deduplicating records.

    Reports the appended rows, new orders and cumulative row count per batch. The batches are
    submitted a second time before counting to exercise idempotency; this must add no rows.
    """

    def append(tx: Transaction, records: DataFrame) -> None:
        tx.append("raw_orders", with_batch(records))

    store = Warehouse(spark, warehouse)
    for _ in range(2):
        apply_batches(source, store, "append_order_batches", [ORDERS], append)

    snapshot = store.snapshot()
    # Sentinel batch number that sorts the base table before every real batch.
    base_batch_no = -(2**32)
    batch_no = F.coalesce(BATCH, F.lit(base_batch_no)).alias("batch_no")
    stored = snapshot.read_parts("raw_orders", snapshot.folders("raw_orders"))
    first_seen = (
        stored.dropna(subset="order_id").groupBy("order_id").agg(F.min(batch_no))
    )
    return (
        union_all([stored.select(batch_no), first_seen.toDF("order_id", "batch_no")])
        .groupBy("batch_no")
        .agg(
            F.count_if(F.col("order_id").isNull()).alias("appended_rows"),
            F.count("order_id").alias("new_orders"),
        )
        # One row per batch is left, so the window needs no partitioning.
        .withColumn(
            "total_rows", F.sum("appended_rows").over(Window.orderBy("batch_no"))
        )
        .filter(F.col("batch_no") > base_batch_no)
        .withColumn("batch_no", F.col("batch_no").try_cast("int"))
    )


def merge_order_batches(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches_per_read: int = BATCHES_PER_READ,
) -> DataFrame:
    """Upsert batches into the latest orders table, ignoring stale and replayed records.

    ``from_batch`` is the batch that supplied the latest record, or null for the base table.
    """

    def merge(tx: Transaction, records: DataFrame) -> None:
        LATEST_ORDERS.keep_newest(
            tx, records, orders.copy_rank(), from_batch=F.col(BATCH)
        )

    store = Warehouse(spark, warehouse)
    job = "merge_order_batches"
    apply_batches(source, store, job, [ORDERS], merge, batches_per_read, in_order=True)
    return store.read(LATEST_ORDERS.name)


def merge_customer_batches(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches_per_read: int = BATCHES_PER_READ,
) -> DataFrame:
    """Upsert batches into the current customers table, allowing out-of-order versions.

    A stored record is replaced in full, and only by a higher-ranked one. Arrival time is ignored.
    """

    def merge(tx: Transaction, records: DataFrame) -> None:
        CURRENT_CUSTOMERS.keep_newest(
            tx, customers.drop_null_customer_ids(records), customers.record_rank()
        )

    store = Warehouse(spark, warehouse)
    apply_batches(
        source, store, "merge_customer_batches", [CUSTOMERS], merge, batches_per_read
    )
    return customers.flatten(store.read(CURRENT_CUSTOMERS.name))


def refresh_customer_summary(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches_per_read: int = BATCHES_PER_READ,
) -> DataFrame:
    """Incrementally update the stored customer summary.

    A newer order version retracts the previous version's contribution; a newer customer version
    updates the name.
    """
    store = Warehouse(spark, warehouse)
    job = "refresh_customer_summary"
    feeds = [ORDERS, CUSTOMERS]
    apply_batches(source, store, job, feeds, accounts.update_summary, batches_per_read)
    return store.read(accounts.SUMMARY.name)


def refresh_tag_revenue(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    batches_per_read: int = BATCHES_PER_READ,
) -> DataFrame:
    """Store a version of tag revenue after each batch, reflecting order and tag changes.

    All of a customer's revenue is attributed to their current tags. Later batches never change
    earlier versions. If one feed of a batch arrives late, versions from that batch on are restated.
    """

    def refresh(tx: Transaction, orders_df: DataFrame, customers_df: DataFrame) -> None:
        changed = accounts.update_tag_revenue(tx, orders_df, customers_df)
        build_versions = partial(
            _tag_revenue_versions, tx.layers(accounts.TAG_REVENUE.name), changed
        )
        if isinstance(tx, Backlog):
            tx.append(
                TAG_REVENUE_VERSIONS, build_versions(tx.batches), once_per_batch=True
            )
        else:
            tx.append(TAG_REVENUE_VERSIONS, build_versions([]))

    store = Warehouse(spark, warehouse)
    job = "refresh_tag_revenue"
    feeds = [ORDERS, CUSTOMERS]
    apply_batches(source, store, job, feeds, refresh, batches_per_read, in_order=True)
    return store.read(TAG_REVENUE_VERSIONS)


def _tag_revenue_versions(
    stored: list[DataFrame], changed: DataFrame, batches: list[int]
) -> DataFrame:
    """Compute tag revenue as of each batch from the stored layers and their changes."""
    versions = (
        union_all([*stored, changed.withColumn("since", F.col(BATCH))])
        .withColumn("batch_no", F.explode(F.lit(batches).cast("array<int>")))
        .filter("since IS NULL OR since <= batch_no")
    )
    active_rows = merge_layers(versions, "batch_no", "tag").filter(~F.col(DELETED))
    return active_rows.select(
        "batch_no", "tag", "revenue", F.col("batch_no").alias(BATCH)
    )
