"""Upserts into warehouse tables that write only the changed rows."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.common import is_distinct_from, evaluate_once
from feedworks.operators.joins import union_all
from feedworks.operators.layers import BATCH, DELETED, LAYER, merge_layers, write_order
from feedworks.operators.ranges import covering_ranges
from feedworks.session import get_shuffle_partitions
from feedworks.sources.files import FileSystem
from feedworks.sources.warehouse import Transaction

_BYTES_PER_BUCKET = 256 * 2**20
_MAX_BUCKETS = 100_000  # Spark's default limit


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Null is treated as a regular key value.

    Each upsert adds a delta layer on top of the base. At ``max_layers``, the deltas are compacted
    into one layer, or into the base once they reach half its size. A base of at least
    ``bucket_from_bytes`` is bucketed by the key, so neither upserts nor reads shuffle it. Files are
    sorted by the key, so once the table reaches ``prune_from_bytes``, `revise` skips data outside
    the ranges of the incoming integer keys. With ``remembers_deleted``, rows are soft-deleted:
    hidden from readers but still visible to `revise`.
    """

    name: str
    key: str
    max_layers: int = 16
    bucket_from_bytes: int = 2**30
    prune_from_bytes: int = 2**24
    remembers_deleted: bool = False

    def exists(self, tx: Transaction) -> bool:
        return bool(tx.folders(self.name))

    def upsert(
        self, tx: Transaction, df: DataFrame, deleted: Column | bool = False
    ) -> DataFrame:
        """Insert, replace or delete one row per key and batch, and return the written rows.

        Columns whose names start with an underscore are written but hidden from readers.
        """
        self.compact(tx)
        metadata_cols = {
            LAYER: F.lit(len(tx.folders(self.name))),
            DELETED: F.lit(deleted),
        }
        df = with_batch(df).withColumns(metadata_cols).sortWithinPartitions(self.key)
        return tx.append(self.name, df, self.key)

    def revise(
        self,
        tx: Transaction,
        incoming_df: DataFrame,
        change: Column,
        stored: Column,
        combine: Callable[[Column, Column], Column],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``before`` and ``after`` state of each key changed by the incoming rows.

        ``stored`` extracts the state of a stored row, and ``change`` aggregates a key's incoming
        rows into a state. ``combine`` merges two states, the first of which may be null. All rows
        share one shuffle with partial aggregation, so a hot key costs one row per task. Pass
        ``keys`` if there is a cheaper source of the incoming keys than ``incoming_df``.

        If the input has a `BATCH` column, results are per batch, each building on the previous one.
        """
        self.compact(tx)
        group_cols = [self.key, BATCH] if BATCH in incoming_df.columns else [self.key]
        before = F.when(F.lit(False), change)  # Null with the state's data type
        if self.exists(tx):
            versions = self._versions(tx, incoming_df if keys is None else keys, stored)
            incoming_df = union_all([versions, incoming_df])
            before = F.max_by("_stored", "_written")
        states = incoming_df.groupBy(*group_cols).agg(
            change.alias("change"), before.alias("before")
        )
        if BATCH in group_cols:
            batch_window = Window.partitionBy(self.key).orderBy(
                F.asc_nulls_first(BATCH)
            )
            preceding = batch_window.rowsBetween(Window.unboundedPreceding, -1)
            changes = F.collect_list("change").over(preceding)
            initial = F.first("before").over(preceding)
            states = states.withColumn("before", F.aggregate(changes, initial, combine))
            states = states.filter(F.col(BATCH).isNotNull())
        states = states.withColumn(
            "after", evaluate_once(combine(F.col("before"), F.col("change")))
        )
        return states.filter(is_distinct_from(F.col("before"), F.col("after"))).drop(
            "change"
        )

    def keep_newest(
        self, tx: Transaction, df: DataFrame, rank: Column, **extra_cols: Column
    ) -> DataFrame:
        """Upsert each key's highest-ranked row unless the stored row ranks equal or higher.

        ``rank`` is a struct of all non-key columns. Returns the upserted rows, each with the rank
        of the row it replaced in ``_replaced``.
        """
        group_cols = [name for name in df.columns if name in (self.key, BATCH)]
        ranked_df = df.select(*group_cols, rank.alias("rank"))
        updates_df = self.revise(
            tx, ranked_df, F.max("rank"), rank, lambda a, b: F.greatest(a, b)
        )
        columns = [
            name if name in group_cols else f"after.{name}" for name in df.columns
        ]
        updates_df = with_batch(updates_df.selectExpr(*columns, "before AS _replaced"))
        return self.upsert(tx, updates_df.withColumns(extra_cols))

    def compact(self, tx: Transaction) -> None:
        """Compact the layers or bucket the base if needed, without changing the table contents."""
        folders = tx.folders(self.name)
        if not folders:
            return
        get_size, (base, *deltas) = (
            FileSystem(tx.spark, tx.location).size,
            folders.values(),
        )
        needs_buckets = (
            not tx.is_bucketed(self.name) and get_size(base) >= self.bucket_from_bytes
        )
        if len(folders) < self.max_layers and not needs_buckets:
            return
        base_size = get_size(base)
        delta_size = sum(map(get_size, deltas))
        rewrite_base = needs_buckets or 2 * delta_size >= base_size
        layer = 0 if rewrite_base else 1
        labels = list(folders)[layer:]
        compacted_df = merge_layers(tx.read_parts(self.name, labels), self.key)
        if rewrite_base and not self.remembers_deleted:
            compacted_df = compacted_df.filter(~F.col(DELETED))
        num_buckets = (
            self._bucket_count(tx, base_size + delta_size) if rewrite_base else None
        )
        compacted_df = compacted_df.withColumn(
            LAYER, F.lit(layer)
        ).sortWithinPartitions(self.key)
        tx.rewrite(self.name, compacted_df, labels, self.key, num_buckets)

    def _bucket_count(self, tx: Transaction, size_bytes: int) -> int | None:
        if size_bytes < self.bucket_from_bytes:
            return None
        # Spark shuffles a table for a join anyway if it has fewer buckets than shuffle partitions.
        return min(
            max(
                get_shuffle_partitions(tx.spark),
                math.ceil(size_bytes / _BYTES_PER_BUCKET),
            ),
            _MAX_BUCKETS,
        )

    def _versions(self, tx: Transaction, keys: DataFrame, stored: Column) -> DataFrame:
        """Return every stored state for the given keys, across all layers."""
        key = F.col(self.key)
        is_requested = key.isin(keys.select(key).distinct())
        predicates = [key.isNull() | is_requested]
        size_bytes = sum(
            map(FileSystem(tx.spark, tx.location).size, tx.folders(self.name).values())
        )
        if (
            size_bytes >= self.prune_from_bytes
            and dict(keys.dtypes)[self.key] == "bigint"
        ):
            # Range predicates are pushed down only if they do not share an OR with the subquery.
            predicates = [covering_ranges(keys, self.key) & is_requested, key.isNull()]
        if not self.remembers_deleted:
            stored = F.when(~F.col(DELETED), stored)
        df = union_all(
            layer.filter(predicate)
            for layer in tx.layers(self.name)
            for predicate in predicates
        )
        return df.select(key, write_order().alias("_written"), stored.alias("_stored"))


def with_batch(df: DataFrame) -> DataFrame:
    """Add a null `BATCH` column if the DataFrame does not already have one."""
    return df if BATCH in df.columns else df.withColumn(BATCH, F.lit(None).cast("int"))
