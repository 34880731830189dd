"""Export tables for downstream systems as CSV or JSON files that round-trip losslessly."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedworks.sources.files import FileSystem, join_uri

SUPERSEDED = "_superseded"
_STAGING_PREFIX = "_draft-"

_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV | {"emptyValue": ""}, "json": {"ignoreNullFields": False}}
_READ_OPTIONS = {"csv": _CSV | {"multiLine": True, "enforceSchema": False}, "json": {}}

# Multiline CSV is not splittable, so each file must be small enough for one task.
_ROWS_PER_FILE = 2_000_000


def publish(df: DataFrame, location: str, feed_name: str, file_format: str) -> str:
    """Write "csv" with a header or "json" lines to the folder ``feed_name`` and return its URI.

    Output is staged and replaces the previous publication only once complete. The previous one is
    moved under `SUPERSEDED`. Raises FileExistsError if the folder contains anything else.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", feed_name):
        raise ValueError(
            f"{feed_name!r} is no feed name: use letters, digits, dots and dashes"
        )
    fs = FileSystem(df.sparkSession, location)
    folder = join_uri(location, feed_name)
    output_pattern = rf"_SUCCESS|\..*\.crc|part-.*\.{file_format}"
    entries = fs.names(join_uri(folder, "*"))
    if fs.is_file(folder) or not all(
        re.fullmatch(output_pattern, name) for name in entries
    ):
        raise FileExistsError(
            f"{folder} exists and is not an earlier {file_format} publication"
        )

    version = f"{feed_name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_folder = join_uri(location, _STAGING_PREFIX + version)
    options = {"maxRecordsPerFile": _ROWS_PER_FILE} | _WRITE_OPTIONS[file_format]
    df.write.save(staging_folder, file_format, **options)
    if fs.exists(folder):
        fs.make_folder(join_uri(location, SUPERSEDED))
        fs.rename(folder, join_uri(location, SUPERSEDED, version))
    fs.rename(staging_folder, folder)
    return folder


def unused_publications(spark: SparkSession, location: str) -> list[str]:
    """List superseded or incomplete publication folders, safe to delete when no job is running."""
    fs = FileSystem(spark, location)
    patterns = {location: f"{_STAGING_PREFIX}*", join_uri(location, SUPERSEDED): "*"}
    return [
        join_uri(parent, name)
        for parent, pattern in patterns.items()
        for name in fs.names(join_uri(parent, pattern))
    ]


def read_publication(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of `publish`, failing on any malformed row."""
    options = {"mode": "FAILFAST"} | _READ_OPTIONS[file_format]
    return spark.read.load(folder, file_format, schema, **options)
