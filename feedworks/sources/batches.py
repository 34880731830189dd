"""Compare the batches available in a source with those a job has already applied."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedworks.operators.joins import union_all
from feedworks.sources.tables import read_table

# One batch of one feed: (batch number, table name, row count, order-independent checksum).
Delivery = tuple[int, str, int, str]


def list_deliveries(
    spark: SparkSession, source: str, tables: Iterable[str]
) -> set[Delivery]:
    """List the batches in each table with row counts and checksums, ignoring ``received_at``."""
    # Cast to string first, since hashing the raw values cannot distinguish which column is null.
    row_hash = (
        F.xxhash64(F.struct("*").cast("string")).cast("decimal(20)").alias("content")
    )
    hashes_df = union_all(
        read_table(spark, source, table)
        .drop("received_at")
        .select("batch_no", F.lit(table).alias("table"), row_hash)
        for table in tables
    )
    deliveries_df = hashes_df.groupBy("batch_no", "table").agg(
        F.count("*"), F.sum("content").cast("string")
    )
    return set(map(tuple, deliveries_df.collect()))


def require_deliveries(
    applied: set[Delivery], available: set[Delivery], job: str
) -> None:
    """Raise if an applied batch is missing from the source, since continuing would lose its data."""
    missing = {delivery[:2] for delivery in applied} - {
        delivery[:2] for delivery in available
    }
    if missing:
        batch_no, table = min(missing)
        raise FileNotFoundError(
            f"{job} needs batch {batch_no} again, but {table} no longer holds it: "
            "restore it, or use a new warehouse"
        )


def has_changed(applied: set[Delivery], available: set[Delivery]) -> bool:
    """Return whether any batch's contents have changed since it was applied."""
    return not {batch[:2] for batch in applied}.isdisjoint(
        batch[:2] for batch in available - applied
    )
