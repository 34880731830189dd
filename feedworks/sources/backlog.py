"""Stage writes for several batches in one pass and apply them one batch at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.operators.layers import BATCH
from feedworks.sources.files import join_uri
from feedworks.sources.warehouse import Transaction


@dataclass(frozen=True)
class _PendingWrite:
    name: str
    schema: StructType
    key: str | None
    folders: dict[str, str]  # keyed by batch number
    once_per_batch: bool


class Backlog(Transaction):
    """A transaction that stages appended rows, partitioned by the `BATCH` column.

    Rows are written in one pass, to one folder per batch. A folder is added to its table only
    when `admit` is called for that batch, so each batch can be committed separately.
    """

    def __init__(self, tx: Transaction, batches: list[int]):
        super().__init__(tx, tx.job, tx.progress)
        self.batches = batches
        self._held: list[_PendingWrite] = []

    def append(
        self,
        name: str,
        df: DataFrame,
        key: str | None = None,
        once_per_batch: bool = False,
    ) -> DataFrame:
        """Stage rows by batch. With ``once_per_batch``, they replace that batch's existing rows."""
        folders = self._write_parts(name, df, F.col(BATCH))
        self._held.append(_PendingWrite(name, df.schema, key, folders, once_per_batch))
        return self._scan(
            [join_uri(self.location, path) for path in folders.values()], df.schema
        )

    def admit(self, batch_no: int) -> None:
        """Add one batch's staged rows to their tables."""
        for write in self._held:
            folder = write.folders.get(str(batch_no))
            parts = {folder: folder} if folder else {}
            existing_labels = self.folders(write.name) if write.once_per_batch else ()
            stale_labels = [
                label for label in existing_labels if label.endswith(f"={batch_no}")
            ]
            self._record(write.name, write.schema, parts, stale_labels, write.key)
