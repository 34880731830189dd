"""Named Parquet tables under one location, with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable. Instead, each
write goes to a new folder, and a small JSON manifest in ``_commits`` then records each table's
folders and each job's progress. A run that stops before committing has no visible effect. A
warehouse supports one writing application at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.operators.layers import BATCH, DELETED, LAYER, apply_upserts
from feedworks.sources.buckets import read_bucketed, write_bucketed
from feedworks.sources.files import FileSystem, join_uri
from feedworks.sources.scratch import scratch_folder, write_partitioned

log = logging.getLogger(__name__)

_SMALL_PART_BYTES = 256 * 2**20
# File that stores a recent commit number, so readers can avoid listing all commits.
_LATEST_COMMIT_HINT = "latest"


@dataclass(frozen=True)
class _Table:
    """Table metadata stored in a commit manifest."""

    schema: dict
    parts: dict[str, str]  # Folders by label, oldest first, relative to the warehouse
    key: str | None  # Set if later parts contain upserts to earlier ones
    buckets: int | None  # Set if the first part is bucketed by the key
    job: str | None


class Snapshot:
    """A view of the warehouse tables as of one commit."""

    def __init__(
        self, spark: SparkSession, location: str, tables: Mapping[str, _Table]
    ):
        self.spark = spark
        self.location = location
        self._tables = dict(tables)

    def names(self) -> list[str]:
        return list(self._tables)

    def folders(self, name: str) -> dict[str, str]:
        """Return a table's folders by label, oldest first. Empty if the table does not exist."""
        parts = self._tables[name].parts if name in self._tables else {}
        return {
            label: join_uri(self.location, folder) for label, folder in parts.items()
        }

    def job_of(self, name: str) -> str | None:
        """Return the name of the job that last wrote the table, if any."""
        return self._tables[name].job

    def is_bucketed(self, name: str) -> bool:
        return self._tables[name].buckets is not None

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, excluding columns whose names start with an underscore."""
        if name not in self._tables:
            raise FileNotFoundError(
                f"the warehouse at {self.location} has no table {name}"
            )
        table = self._tables[name]
        columns = [
            column for column in self._schema(name).names if not column.startswith("_")
        ]
        if table.key is None:
            return self.read_parts(name, table.parts).select(*columns)
        required_cols = [*columns, LAYER, BATCH, DELETED]
        df, *deltas = (layer.select(*required_cols) for layer in self.layers(name))
        if deltas:
            df = apply_upserts(df, deltas[0], table.key)
        return df.filter(~F.col(DELETED)).select(*columns)

    def read_parts(self, name: str, labels: Iterable[str]) -> DataFrame:
        """Read the parts with the given labels, ignoring unknown labels."""
        folders_by_label = self.folders(name)
        folders = [
            folders_by_label[label] for label in labels if label in folders_by_label
        ]
        return self._scan(folders, self._schema(name))

    def layers(self, name: str) -> list[DataFrame]:
        """Return a keyed table's base, followed by one DataFrame of all its deltas, if any."""
        table = self._tables[name]
        schema = self._schema(name)
        folders = list(self.folders(name).values())
        if table.buckets:
            base_df = read_bucketed(
                self.spark, folders[0], schema, table.key, table.buckets
            )
        else:
            base_df = self._scan(folders[:1], schema)
        return [base_df, self._scan(folders[1:], schema)] if folders[1:] else [base_df]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name].schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_cols)


class Transaction(Snapshot):
    """A set of writes committed atomically together with the job's ``progress``."""

    def __init__(self, snapshot: Snapshot, job: str | None, progress: dict):
        super().__init__(snapshot.spark, snapshot.location, snapshot._tables)
        self.job = job
        self.progress = progress
        self.written: dict[str, _Table] = {}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self.rewrite(name, df, dropping=self.folders(name))

    def append(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Append to the table, as upserts if ``key`` is given, and return the written rows."""
        return self.rewrite(name, df, dropping=(), key=key)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        dropping: Iterable[str],
        key: str | None = None,
        num_buckets: int | None = None,
    ) -> DataFrame:
        """Replace the ``dropping`` parts with one new part and return the written rows."""
        folder = self._new_folder(name)
        if num_buckets:
            write_bucketed(df, join_uri(self.location, folder), key, num_buckets)
        else:
            df.write.parquet(join_uri(self.location, folder))
        self._record(name, df.schema, {folder: folder}, dropping, key, num_buckets)
        return self.read_parts(name, [folder])

    def replace_parts(
        self, name: str, df: DataFrame, partition_col: Column, dropping: Iterable[str]
    ) -> None:
        """Replace the ``dropping`` parts with one part per value of ``partition_col``."""
        self._record(
            name, df.schema, self._write_parts(name, df, partition_col), dropping
        )

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
        replace: bool = False,
    ) -> None:
        """Append each row to the table named by ``target_table``, in a single pass.

        ``tables`` maps table names to their columns. With ``replace``, the tables are overwritten.
        """
        partition_col = F.col("part")

        def null_if_unused(column: str) -> Column:
            tables_with_column = [
                name for name, columns in tables.items() if column in columns
            ]
            if len(tables_with_column) == len(tables):
                return F.col(column)
            return F.when(partition_col.isin(tables_with_column), F.col(column)).alias(
                column
            )

        output_cols = dict.fromkeys(
            column for columns in tables.values() for column in columns
        )
        routed_df = df.withColumn("part", target_table).select(
            *map(null_if_unused, output_cols), partition_col
        )
        folders = self._write_parts(next(iter(tables)), routed_df, partition_col)
        for name, columns in tables.items():
            schema = StructType([df.schema[column] for column in columns])
            parts = {folders[name]: folders[name]} if name in folders else {}
            self._record(name, schema, parts, self.folders(name) if replace else ())

    def merge_small_parts(self, name: str) -> None:
        """Compact the small parts left by repeated appends into one. No-op for keyed tables."""
        if self._tables[name].key is not None:
            return
        fs = FileSystem(self.spark, self.location)
        folders = self.folders(name)
        small_parts = [
            label for label in folders if fs.size(folders[label]) < _SMALL_PART_BYTES
        ]
        if len(small_parts) > 1:
            self.rewrite(
                name,
                self.read_parts(name, small_parts).hint("rebalance"),
                dropping=small_parts,
            )

    def _new_folder(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(
                f"{name!r} is no table name: use letters, digits and underscores"
            )
        return join_uri(name, uuid.uuid4().hex[:16])

    def _write_parts(
        self, name: str, df: DataFrame, partition_col: Column
    ) -> dict[str, str]:
        folder = self._new_folder(name)
        subfolders = write_partitioned(
            df, partition_col, join_uri(self.location, folder)
        )
        return {
            label: join_uri(folder, subfolder)
            for label, subfolder in subfolders.items()
        }

    def _record(
        self,
        name: str,
        schema: StructType,
        parts: dict[str, str],
        dropping: Iterable[str] = (),
        key: str | None = None,
        num_buckets: int | None = None,
    ) -> None:
        retained_parts = dict(self._tables[name].parts) if name in self._tables else {}
        for label in dropping:
            retained_parts.pop(label, None)
        if retained_parts:
            num_buckets = self._tables[name].buckets
        table = _Table(
            schema.toNullable().jsonValue(),
            retained_parts | parts,
            key,
            num_buckets,
            self.job,
        )
        self._tables[name] = self.written[name] = table


class Warehouse:
    """The tables at a location. Without one, a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or scratch_folder(spark))
        self._files = FileSystem(spark, self.location)
        self._commits = join_uri(self.location, "_commits")

    def snapshot(self) -> Snapshot:
        _, tables, _ = self._last_commit()
        return Snapshot(self.spark, self.location, tables)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite one table and return the written rows."""
        with self.transaction() as tx:
            return tx.replace(name, df)

    def sql(self, text: str, /, **parameters: object) -> DataFrame:
        """Query the tables by name. Values are bound to ``:name`` markers, never interpolated."""
        snapshot = self.snapshot()
        for name in snapshot.names():
            snapshot.read(name).createOrReplaceTempView(name)
        return self.spark.sql(text, args=parameters)

    def progress(self, job: str) -> dict:
        """Return a job's progress. Empty if it never ran or another writer changed its tables."""
        _, _, progress = self._last_commit()
        return progress.get(job, {})

    @contextmanager
    def transaction(
        self, job: str | None = None, restart: bool = False
    ) -> Iterator[Transaction]:
        """`begin` a transaction, and `commit` it if the block exits without an error."""
        tx = self.begin(job, restart)
        yield tx
        self.commit(tx)

    def begin(self, job: str | None = None, restart: bool = False) -> Transaction:
        """Start a transaction from the latest commit.

        A named job sees only its own tables, or none if it has no progress or ``restart`` is set.
        """
        _, tables, progress = self._last_commit()
        job_progress = {} if restart else progress.get(job, {})
        if job is not None:
            tables = {
                name: table
                for name, table in tables.items()
                if job_progress and table.job == job
            }
        return Transaction(
            Snapshot(self.spark, self.location, tables), job, job_progress
        )

    def commit(self, tx: Transaction) -> None:
        """Atomically publish the transaction's writes so far."""
        version, tables, progress = self._last_commit()
        for name in tx.written.keys() & tables.keys():
            progress.pop(tables[name].job, None)
        if tx.job is not None:
            progress[tx.job] = tx.progress
        manifest = {
            "tables": {
                name: asdict(table) for name, table in (tables | tx.written).items()
            },
            "progress": progress,
        }
        temp_path = join_uri(self._commits, f"{uuid.uuid4().hex}.draft")
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.rename(temp_path, self._commit_file(version + 1))
        self._files.write_text(
            join_uri(self._commits, _LATEST_COMMIT_HINT),
            str(version + 1),
            overwrite=True,
        )
        log.info(
            "commit %d to %s: %s", version + 1, self.location, ", ".join(tx.written)
        )

    def unused_folders(self) -> list[str]:
        """List orphaned folders from replaced or uncommitted writes.

        They are safe to delete once nothing is running.
        """
        _, tables, _ = self._last_commit()
        referenced = {
            folder for table in tables.values() for folder in table.parts.values()
        }
        parents = {folder.rpartition("/")[0] for folder in referenced} | set(tables)
        existing = {
            join_uri(parent, name)
            for parent in parents
            for name in self._files.names(join_uri(self.location, parent, "[!_]*"))
        }
        return [
            join_uri(self.location, folder)
            for folder in sorted(existing - referenced - parents)
        ]

    def _commit_file(self, version: int) -> str:
        return join_uri(self._commits, f"{version:012d}.json")

    def _last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits.

        The hint file is not part of the commit, so it may be stale, missing or partially written.
        """
        if not self._files.exists(self._commits):
            return 0
        try:
            version = int(
                self._files.read_text(join_uri(self._commits, _LATEST_COMMIT_HINT))
            )
        except (Py4JJavaError, ValueError):
            version = 0
        if not self._files.exists(self._commit_file(version)):
            name = self._files.last_name(join_uri(self._commits, "*.json")) or "0"
            return int(name.removesuffix(".json"))
        while self._files.exists(self._commit_file(version + 1)):
            version += 1
        return version

    def _last_commit(self) -> tuple[int, dict[str, _Table], dict[str, dict]]:
        version = self._last_number()
        if not version:
            return 0, {}, {}
        manifest = json.loads(self._files.read_text(self._commit_file(version)))
        tables = {
            table: _Table(**fields) for table, fields in manifest["tables"].items()
        }
        return version, tables, manifest["progress"]
