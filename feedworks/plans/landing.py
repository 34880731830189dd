"""Ingest delivered CSV and JSON files into raw tables, quarantining malformed input.

A feed name is the path of a file, directory, glob or ``.parquet`` archive relative to the source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import constant_map
from feedworks.model import customers
from feedworks.operators.joins import union_all
from feedworks.operators.profile import key_profile
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.schemas import CUSTOMER, ORDER
from feedworks.session import run_concurrently
from feedworks.sources import csv_feed, inventory, json_feed, json_files
from feedworks.sources.deliveries import Feed, feed_read_context
from feedworks.sources.files import join_uri
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Transaction, Warehouse

ORDER_FEED = "order_files.parquet"
CUSTOMER_FEED = "customer_files.parquet"

QUARANTINED_LINES = "quarantined_order_lines"
QUARANTINED_FILES = "quarantined_customer_files"
# Maps each raw table to the table that tracks its ingested files.
INGESTED_FILES = {
    "raw_orders": "taken_order_files",
    "raw_customers": "taken_customer_files",
}


def store_orders(
    tx: Transaction,
    records: DataFrame,
    files: DataFrame,
    columns: Sequence[str],
    replace: bool,
) -> None:
    """Write valid `csv_feed.read_records` rows to ``raw_orders`` and quarantine the rest."""
    quarantine_columns = ["file_id", "object_key", "line_no", "reason", "line"]
    _store(
        tx,
        records,
        files,
        {"raw_orders": columns, QUARANTINED_LINES: quarantine_columns},
        replace,
    )


def _store(
    tx: Transaction,
    df: DataFrame,
    files: DataFrame,
    columns_by_table: dict,
    replace: bool,
) -> None:
    raw_table, quarantine_table = columns_by_table
    target_table = F.when(F.col("reason").isNull(), raw_table).otherwise(
        quarantine_table
    )
    write = tx.replace if replace else tx.append
    run_concurrently(
        tx.spark,
        lambda: tx.route(df, target_table, columns_by_table, replace),
        lambda: write(INGESTED_FILES[raw_table], files.select("file_id", "object_key")),
    )


def _land_orders(tx: Transaction, feed: Feed, replace: bool = True) -> None:
    store_orders(
        tx, csv_feed.read_records(feed.lines, ORDER), feed.files, ORDER.names, replace
    )


def _land_customers(
    tx: Transaction, feed: Feed, json_lines: bool, replace: bool = True
) -> None:
    reason = F.when(F.col("body").isNotNull(), "not an array of objects").alias(
        "reason"
    )
    df = json_files.read_objects(feed, CUSTOMER, json_lines)
    df = df.select("*", reason, *json_feed.typed_columns(F.col("record"), CUSTOMER))
    quarantine_columns = ["file_id", "object_key", "reason", "body"]
    _store(
        tx,
        df,
        feed.files,
        {"raw_customers": CUSTOMER.names, QUARANTINED_FILES: quarantine_columns},
        replace,
    )


def land(
    warehouse: Warehouse, orders_feed: str, customers_feed: str, json_lines: bool
) -> None:
    """Atomically replace both raw tables from two feed URIs. Fails if either feed is missing."""
    spark = warehouse.spark
    order_files = Feed(spark, orders_feed)
    customer_files = Feed(spark, customers_feed)
    with feed_read_context(spark), warehouse.transaction() as tx:
        run_concurrently(
            spark,
            lambda: _land_orders(tx, order_files),
            lambda: _land_customers(tx, customer_files, json_lines),
        )


def land_new_files(
    warehouse: Warehouse, orders_feed: str, customers_feed: str, json_lines: bool
) -> dict[str, int]:
    """Append new files to both raw tables in one commit; return the new file count per table."""
    spark, tx = warehouse.spark, warehouse.begin()
    feeds = {}
    for (raw_table, files_table), uri in zip(
        INGESTED_FILES.items(), (orders_feed, customers_feed)
    ):
        if raw_table in tx.names() and files_table not in tx.names():
            raise FileExistsError(
                f"{raw_table} in {tx.location} was not landed from files: rebuild it"
            )
        feeds[raw_table] = Feed(
            spark, uri, tx.read(files_table) if raw_table in tx.names() else None
        )

    def append_new_files(
        raw_table: str, land_feed: Callable[..., None], *options: bool
    ) -> int:
        count = feeds[raw_table].files.count()
        if count or raw_table not in tx.names():
            land_feed(tx, feeds[raw_table], *options, replace=False)
        return count

    with feed_read_context(spark):
        counts = run_concurrently(
            spark,
            lambda: append_new_files("raw_orders", _land_orders),
            lambda: append_new_files("raw_customers", _land_customers, json_lines),
        )
    if tx.written:
        warehouse.commit(tx)
    return dict(zip(feeds, counts))


def load_orders_csv(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    orders_feed: str = ORDER_FEED,
) -> DataFrame:
    """Load CSV order files with a header row into ``raw_orders`` as is, to be cleaned later.

    Duplicates, whitespace, currency strings and quoted newlines are preserved; empty fields become
    null. A file with an unexpected header is quarantined, as is the first line of any record that
    does not match the declared schema; parsing resumes on the next line.
    """
    with feed_read_context(spark), Warehouse(spark, warehouse).transaction() as tx:
        _land_orders(tx, Feed(spark, join_uri(source, orders_feed)))
    return tx.read("raw_orders")


def quarantine_csv_lines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    orders_feed: str = ORDER_FEED,
) -> DataFrame:
    """Load the order files and return the rejected lines, so the producer can resend them.

    The reason is "header" for an invalid header, which rejects the whole file, "shape" for bad
    quoting or a wrong field count, and otherwise "integer" or "timestamp" for an invalid value.
    """
    with feed_read_context(spark), Warehouse(spark, warehouse).transaction() as tx:
        _land_orders(tx, Feed(spark, join_uri(source, orders_feed)))
    return tx.read(QUARANTINED_LINES).drop("object_key")


def load_customers_json(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    customers_feed: str = CUSTOMER_FEED,
    json_lines: bool = False,
) -> DataFrame:
    """Load JSON arrays of customer versions into ``raw_customers``; stored nested, returned flat.

    A value of the wrong type becomes null and its record is kept. A file that is not entirely an
    array of objects is quarantined. With ``json_lines``, the feed is read as plain JSON Lines
    files, which may be of any size.
    """
    with feed_read_context(spark), Warehouse(spark, warehouse).transaction() as tx:
        _land_customers(tx, Feed(spark, join_uri(source, customers_feed)), json_lines)
    return customers.flatten(tx.read("raw_customers"))


def land_raw_feeds(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    orders_feed: str = ORDER_FEED,
    customers_feed: str = CUSTOMER_FEED,
    json_lines: bool = False,
) -> DataFrame:
    """Run only the load stage: land both feeds unchanged and count the files, rows and keys.

    Both raw tables are replaced in one commit, so reruns are idempotent.
    """
    store = Warehouse(spark, warehouse)
    land(
        store,
        join_uri(source, orders_feed),
        join_uri(source, customers_feed),
        json_lines,
    )
    return union_all(
        key_profile(store.read(name), key).select(
            F.lit(name).alias("table_name"),
            F.lit(store.read(INGESTED_FILES[name]).count())
            .cast("bigint")
            .alias("file_count"),
            "row_count",
            "distinct_keys",
        )
        for name, key in {
            "raw_orders": "order_id",
            "raw_customers": "customer_id",
        }.items()
    )


def _validate_files(order_files: Feed, customer_files: Feed) -> DataFrame:
    order_results = csv_feed.read_records(order_files.lines, ORDER).groupBy("file_id")
    order_results = order_results.agg(
        F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
        F.bool_or(F.col("reason") == "header").alias("refused"),
    )
    arrays = json_feed.parse_arrays(json_files.read_bodies(customer_files), CUSTOMER)
    customer_results = arrays.groupBy("file_id").agg(
        F.sum(F.array_size("records")).alias("loaded_rows"),
        F.bool_or(F.col("records").isNull()).alias("refused"),
    )

    def build_file_report(name: str, feed: Feed, results: DataFrame) -> DataFrame:
        files = inventory.list_files(feed).join(results, "file_id", "left")
        readable = (F.col("size_bytes") > 0) & ~F.col("refused").eqNullSafe(True)
        return files.withColumns({"feed": F.lit(name), "readable": readable})

    return build_file_report("orders", order_files, order_results).unionByName(
        build_file_report("customers", customer_files, customer_results)
    )


def feed_object_manifest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    orders_feed: str = ORDER_FEED,
    customers_feed: str = CUSTOMER_FEED,
) -> DataFrame:
    """Store a manifest of every delivered file with its size, readability and loadable row count.

    ``first_file_id`` is the earliest byte-identical file delivered in the same feed.
    """
    feeds = [
        Feed(spark, join_uri(source, name)) for name in (orders_feed, customers_feed)
    ]
    with feed_read_context(spark):
        files = materialize(_validate_files(*feeds))
    manifest = with_group_aggregates(
        files.fillna(0, "loaded_rows"),
        detect_skewed_keys(files, ["feed", "digest"]),
        first_file_id=F.min_by("file_id", F.struct("delivered_at", "file_id")),
    ).select(
        "feed",
        "file_id",
        "object_key",
        "size_bytes",
        "readable",
        "loaded_rows",
        "first_file_id",
    )
    return Warehouse(spark, warehouse).replace("feed_object_manifest", manifest)


def infer_csv_column_types(
    spark: SparkSession, source: str, orders_feed: str = ORDER_FEED
) -> DataFrame:
    """Infer each CSV file's column types, to detect header drift and preview schema inference.

    A column can look numeric in a small or clean file but be text across the whole feed, which is
    why loading uses a declared schema.
    """
    with feed_read_context(spark):
        return materialize(
            csv_feed.infer_column_types(
                Feed(spark, join_uri(source, orders_feed)).lines
            )
        )


def infer_json_field_types(
    spark: SparkSession,
    source: str,
    customers_feed: str = CUSTOMER_FEED,
    json_lines: bool = False,
) -> DataFrame:
    """Count the values in the readable customer files by field and JSON type.

    Loading silently ignores unknown fields and nulls values of the wrong type. Both are reported
    here with ``declared`` set to false, along with the first affected file.
    """
    with feed_read_context(spark):
        objects = json_files.read_objects(
            Feed(spark, join_uri(source, customers_feed)), None, json_lines
        )
        counts = materialize(
            json_feed.field_types(objects, "record")
            .groupBy("field", "json_type")
            .agg(
                F.count("*").alias("value_count"),
                F.count_distinct("file_id").alias("file_count"),
                F.min("file_id").alias("first_file_id"),
            )
        )
    actual = F.col("json_type")
    expected = constant_map(json_feed.declared_types(CUSTOMER))[F.col("field")]
    is_declared = expected.isNotNull() & ((actual == expected) | (actual == "null"))
    return counts.withColumn("declared", is_declared)
