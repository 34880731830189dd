"""Read and write Parquet folders bucketed by a join key, so that joins avoid shuffling them.

Spark stores bucketing metadata in the catalog rather than in the files. Each call therefore
registers a short-lived external table; dropping it does not delete the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedworks.sources.files import FileSystem


def write_bucketed(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write a DataFrame to a new folder, with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_table(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=FileSystem(spark, folder).absolute(folder)
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by `write_bucketed`. The key and bucket count must match the write."""
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION :folder",
            args={"folder": FileSystem(spark, folder).absolute(folder)},
        )
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"feedworks_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
