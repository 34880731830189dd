"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa

from feedworks.llm.words import WORD

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "rank",
    "count",
    "order",
    "part",
    "size",
    "score",
    "start",
    "path",
    "block",
)


def random_words(count, seed, vocabulary=5000):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def words(text):
    return re.findall(WORD, (text or "").encode().lower().decode())


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, adding the conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()}
        | dict.fromkeys(["text", *CONFLICTING_COLUMN_NAMES], pa.string())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, *CONFLICTING_COLUMN_NAMES))) for row in rows],
        schema,
    )
    return spark.createDataFrame(table).coalesce(partitions)


def kept(df):
    """Assert that the passthrough columns are unchanged and return the sorted (doc_id, text) pairs."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert all(row[2:] == CONFLICTING_COLUMN_NAMES for row in rows)
    return sorted((row[:2] for row in rows), key=repr)
