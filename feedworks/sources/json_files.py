"""Read the objects of a JSON feed, splitting large files across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.operators.joins import broadcast_if_small
from feedworks.operators.ordering import with_running_aggregates
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.deliveries import Feed, explode_with_position, maybe_repartition
from feedworks.sources.json_feed import parse_arrays
from feedworks.sources.scratch import materialize

# Files of at least this size are read by multiple tasks.
LONG_FILE_BYTES = 256 * 2**20

# Maximum size of a Spark string value.
_LARGEST_VALUE_BYTES = 2**31 - 2**20
_LINES_PER_BLOCK = 1024

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_SEGMENT = rf'(?:{_STRING}|\}}(?!\s*+,)|[^"}}]++)*+\}}?'
_LEADING_COMMA = r"\A[ \t\r\n]*+,"


def read_objects(
    feed: Feed, schema: StructType | None, json_lines: bool = False
) -> DataFrame:
    """Return one row per JSON object: file_id, object_key and ``record`` from `parse_arrays`.

    A malformed file (or line, with ``json_lines``) yields one row with its raw ``body`` instead.
    The body is empty for a large file, which can be looked up by its object_key.
    """
    parsed_df = parse_arrays(read_bodies(feed, json_lines), schema)
    parsed_df = parsed_df.withColumn(
        "body", F.when(F.col("records").isNull(), F.col("body"))
    )
    # An archived body is parsed by one task, but its objects can be repartitioned afterwards.
    return (
        explode_with_position(parsed_df, "records", feed.parsing_tasks)
        .select("file_id", "object_key", "body", F.col("element").alias("record"))
        .filter(F.col("record").isNotNull() | F.col("body").isNotNull())
    )


def read_bodies(feed: Feed, json_lines: bool = False) -> DataFrame:
    """Read JSON arrays small enough for one task: whole files, records of large files, or lines."""
    columns = ["file_id", "object_key", "body"]
    if json_lines:
        lines_df = feed.bodies() if feed.is_archive else feed.loose_lines()
        lines_df = lines_df.withColumnRenamed("line", "body").select(*columns)
        return lines_df.withColumn("body", F.concat(F.lit("["), "body", F.lit("]")))
    files_df = feed.bodies(below_bytes=LONG_FILE_BYTES).select(*columns)
    if (
        feed.is_archive
        or feed.files.filter(F.col("size_bytes") >= LONG_FILE_BYTES).isEmpty()
    ):
        return maybe_repartition(files_df, feed.parsing_tasks, "file_id")
    segments_df = materialize(
        _split_into_segments(feed.lines(F.isnotnull, from_bytes=LONG_FILE_BYTES).rows)
    )
    # A missing bracket would make the rest of a file look like one record.
    segments_df, unbalanced_df = _separate_invalid_files(
        segments_df, F.sum("nesting") == 0
    )
    records_df = parse_arrays(_split_into_records(segments_df)).withColumn(
        "records", F.array_size("records")
    )
    all_non_empty = F.count_if(F.col("records") > 0) == F.count("*")
    is_single_array = (F.count("records") == 1) & (F.count("*") == 1)
    records_df, malformed_df = _separate_invalid_files(
        materialize(records_df), all_non_empty | is_single_array
    )
    return (
        files_df.union(records_df.select(*columns))
        .union(unbalanced_df)
        .union(malformed_df)
    )


def _separate_invalid_files(
    df: DataFrame, is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of valid files, and one row with an empty body for each invalid file.

    ``is_valid`` is an aggregate expression evaluated per file.
    """
    validation_df = df.groupBy("file_id", "object_key").agg(is_valid.alias("is_sound"))
    invalid_df = materialize(
        validation_df.filter("NOT is_sound").selectExpr(
            "file_id", "object_key", "'' body"
        )
    )
    return (
        df.join(
            broadcast_if_small(invalid_df.select("file_id")), "file_id", "left_anti"
        ),
        invalid_df,
    )


def _split_into_segments(lines_df: DataFrame) -> DataFrame:
    """Split files at each comma after an object and compute each segment's change in nesting depth.

    A JSON string cannot span lines, so braces inside strings can be identified independently in
    each block of lines.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block")
    blocks_df = lines_df.groupBy("file_id", "object_key", block).agg(
        F.array_join(sorted_lines["line"], "\n").alias("lines")
    )
    segments = F.posexplode(F.regexp_extract_all("lines", F.lit(_SEGMENT), 0))
    without_strings = F.regexp_replace("text", _STRING, "")
    depth_change = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
        without_strings, F.lit(r"[\]}]")
    )
    return (
        blocks_df.select(
            "file_id", "object_key", "block", segments.alias("place", "text")
        )
        .filter((F.col("text") != "") | (F.col("place") == 0))
        .withColumn("nesting", depth_change)
    )


def _split_into_records(segments_df: DataFrame) -> DataFrame:
    """Split files at the commas of their top-level array and wrap each record in its own array.

    A running sum over the output of `_split_into_segments` identifies the top-level commas.
    """
    order_by = ["block", "place"]
    file_skew = detect_skewed_keys(segments_df, ["file_id"])
    sums = {"depth": F.col("nesting"), "offset": F.octet_length("text")}
    starts_record = (F.col("depth") - F.col("nesting") == 1) & F.col("text").rlike(
        _LEADING_COMMA
    )
    start_offset = F.when(starts_record, F.col("offset")).otherwise(0)
    offsets_df = with_running_aggregates(segments_df, order_by, file_skew, sums)
    offsets_df = with_running_aggregates(
        offsets_df, order_by, file_skew, maxima={"piece": start_offset}
    )

    too_long_error = F.raise_error(
        F.concat(F.lit("a record is longer than Spark can hold: "), "object_key")
    )
    text = (
        F.when(F.col("offset") - F.col("piece") > _LARGEST_VALUE_BYTES, too_long_error)
        .when(starts_record, F.regexp_replace("text", _LEADING_COMMA, "["))
        .otherwise(F.col("text"))
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", text.alias("text")))
    )
    closing_bracket = F.when(F.max_by("depth", "offset") == 1, "]").otherwise("")
    body = F.concat(F.array_join(sorted_segments["text"], "\n"), closing_bracket)
    return offsets_df.groupBy("file_id", "object_key", "piece").agg(body.alias("body"))
