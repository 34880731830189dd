"""Build the warehouse in full or step by step, and update it incrementally as files arrive."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import constant_map, total
from feedworks.model import orders, steps
from feedworks.operators.joins import key_hashes, union_all
from feedworks.plans import landing
from feedworks.session import run_concurrently
from feedworks.sources.files import join_uri
from feedworks.sources.tables import appended_since, fingerprint, read_table
from feedworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = ("raw_orders", "raw_customers")
DERIVED_TABLES = tuple(steps.INPUTS)

_REVENUE_COLUMNS = {
    "clean_orders": "line_total",
    "customer_order_summary": "total_revenue",
    "tag_revenue": "revenue",
}


def build_derived_tables(
    source: str,
    warehouse: Warehouse,
    min_orders: int = 1,
    resume: bool = False,
    stop_after: str = DERIVED_TABLES[-1],
) -> list[str]:
    """Write the derived tables in order from their stored inputs; return the names of those reused.

    With ``resume``, a table is reused if its input files and threshold are unchanged.
    """
    _require_step(stop_after)
    spark = warehouse.spark
    raw_fingerprints = run_concurrently(
        spark, *(partial(fingerprint, spark, source, name) for name in RAW_TABLES)
    )
    fingerprints = dict(zip(RAW_TABLES, raw_fingerprints))
    tables = {name: read_table(spark, source, name) for name in RAW_TABLES}
    reused = []
    for name, inputs in steps.INPUTS.items():
        lineage = steps.note(name, fingerprints.get, min_orders)
        prev_lineage = steps.read_lineage(warehouse, name) if resume else {}
        if prev_lineage == lineage:
            reused.append(name)
        else:
            df = steps.derive_table(
                name, [tables[table] for table in inputs], min_orders
            )
            if prev_lineage and name == "orders_deduped":
                new_df = appended_since(
                    spark, source, "raw_orders", *prev_lineage["built_from"]
                )
                if new_df is not None:
                    df = _deduplicate_incrementally(
                        warehouse.read(name), tables["raw_orders"], new_df
                    )
            steps.write_table(warehouse, name, df, lineage)
        log.info("%s %s", "kept" if name in reused else "built", name)
        if name == stop_after:
            break
        tables[name], fingerprints[name] = warehouse.read(name), fingerprint(
            spark, warehouse.location, name
        )
    return reused


def _deduplicate_incrementally(
    deduped_df: DataFrame, raw_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Deduplicate only orders with new records, or all orders if too many keys have changed."""
    changed_keys = key_hashes(new_df, "order_id")
    if changed_keys is None:
        return orders.deduplicate(raw_df)
    is_changed = F.xxhash64("order_id") == F.col("_hash")
    updated_df = orders.deduplicate(raw_df.join(changed_keys, is_changed, "left_semi"))
    return deduped_df.join(changed_keys, is_changed, "left_anti").unionByName(
        updated_df
    )


def _require_step(name: str) -> None:
    if name not in DERIVED_TABLES:
        raise ValueError(
            f"{name!r} is no step: choose one of {', '.join(DERIVED_TABLES)}"
        )


def table_totals(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return table_name, row_count and revenue (null if not applicable) for each stored table."""
    snapshot = warehouse.snapshot()
    revenue_exprs = {name: total(column) for name, column in _REVENUE_COLUMNS.items()}
    return union_all(
        snapshot.read(name).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue_exprs.get(name, F.lit(None).cast("double")).alias("revenue"),
        )
        for name in table_names
    )


def row_counts(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return table_name and row_count for each stored table."""
    return table_totals(warehouse, table_names).drop("revenue")


def run_report(warehouse: Warehouse, new_files: Mapping[str, int]) -> DataFrame:
    """Return `table_totals` for all six tables, plus the number of files ingested per raw table."""
    file_count = (
        constant_map(new_files)[F.col("table_name")].cast("bigint").alias("new_files")
    )
    totals = table_totals(warehouse, RAW_TABLES + DERIVED_TABLES)
    return totals.select("table_name", file_count, "row_count", "revenue")


def run_transforms(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    min_orders: int = 1,
    resume: bool = False,
) -> DataFrame:
    """Run only the transform stage: build the four derived tables and return their row counts.

    ``resume`` reuses tables that an interrupted run completed from the same input.
    """
    store = Warehouse(spark, warehouse)
    build_derived_tables(source, store, min_orders, resume)
    return row_counts(store, DERIVED_TABLES)


def run_step(
    spark: SparkSession, source: str, step: str, min_orders: int = 1
) -> DataFrame:
    """Rebuild one derived table in the warehouse at ``source`` from its stored inputs.

    ``step`` is the table name. Its inputs are used even if they are stale, and no other table is
    modified. Returns the new row count and revenue.
    """
    _require_step(step)
    store = Warehouse(spark, source)
    lineage = steps.note(step, partial(fingerprint, spark, source), min_orders)
    inputs = [read_table(spark, source, name) for name in steps.INPUTS[step]]
    steps.write_table(
        store, step, steps.derive_table(step, inputs, min_orders), lineage
    )
    return table_totals(store, [step])


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    orders_feed: str = landing.ORDER_FEED,
    customers_feed: str = landing.CUSTOMER_FEED,
    json_lines: bool = False,
    min_orders: int = 1,
) -> DataFrame:
    """Run a full refresh: ingest the feeds, build the derived tables and return all six row counts.

    Both feed paths are relative to ``source``. Every table is overwritten, so the job is idempotent
    and safe to rerun after an interruption. Unreadable lines and files go to quarantine tables.
    """
    store = Warehouse(spark, warehouse)
    landing.land(
        store,
        join_uri(source, orders_feed),
        join_uri(source, customers_feed),
        json_lines,
    )
    build_derived_tables(store.location, store, min_orders)
    return row_counts(store, RAW_TABLES + DERIVED_TABLES)


def update_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    orders_feed: str = landing.ORDER_FEED,
    customers_feed: str = landing.CUSTOMER_FEED,
    json_lines: bool = False,
    min_orders: int = 1,
) -> DataFrame:
    """Run an incremental load: ingest new files and update all six tables.

    Regardless of its timestamp, a file is new until a run records its file id (or its path, for a
    plain file). The result matches a full rebuild over all files received so far, even after an
    interruption. Returns each table's new file count, row count and revenue.
    """
    store = Warehouse(spark, warehouse)
    feed_uris = join_uri(source, orders_feed), join_uri(source, customers_feed)
    new_files = landing.land_new_files(store, *feed_uris, json_lines)
    build_derived_tables(store.location, store, min_orders, resume=True)
    return run_report(store, new_files)


def resume_rebuild(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    stop_after: str = "clean_orders",
) -> DataFrame:
    """Simulate failure recovery: stop a build after a step, resume it and report reused tables.

    To resume a build that was actually interrupted, call `run_transforms` with ``resume``.
    """
    store = Warehouse(spark, warehouse)
    build_derived_tables(source, store, stop_after=stop_after)
    reused = build_derived_tables(source, Warehouse(spark, store.location), resume=True)
    return table_totals(store, DERIVED_TABLES).withColumn(
        "reused", F.col("table_name").isin(reused)
    )
