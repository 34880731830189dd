"""Strict CSV parsing with per-line validation.

Spark's CSV reader repairs stray quotes and cannot report the file and line of a malformed record.
Here a record is either cast to the declared schema, or its first line is rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from feedworks.functions.common import evaluate_once
from feedworks.functions.dates import parse_iso_date, parse_timestamp
from feedworks.functions.text import parse_integer
from feedworks.sources.csv_records import cells, merge_multiline_records, may_end_record
from feedworks.sources.deliveries import Lines, LineTest

LineReader = Callable[[LineTest, LineTest], Lines]

# Parser and rejection reason for each non-string type. If several fail, the first listed is used.
_PARSERS = {
    LongType(): (parse_integer, "integer"),
    TimestampNTZType(): (parse_timestamp, "timestamp"),
}


def read_records(read_lines: LineReader, schema: StructType) -> DataFrame:
    """Parse CSV records into file_id, object_key, line_no, line, schema columns and ``reason``.

    The reason is null for a valid record, otherwise "shape", "integer" or "timestamp". A file with
    an invalid header yields only that line, with the reason "header". Valid headers and empty lines
    are skipped. ``read_lines`` takes a header function and a line predicate, like `Feed.lines`.
    """
    may_end = partial(may_end_record, cells_after=int(schema[-1].dataType in _PARSERS))
    lines = read_lines(lambda line: line == ",".join(schema.names), may_end)
    records_df = merge_multiline_records(
        lines, lambda df: _parse(df, schema).filter("reason IS NULL")
    )
    return _parse(records_df, schema)


def _parse(lines_df: DataFrame, schema: StructType) -> DataFrame:
    parsed_columns = {}
    failure_conditions = {reason: F.lit(False) for _, reason in _PARSERS.values()}
    for index, field in enumerate(schema):
        cell = F.get("cells", index)
        if field.dataType in _PARSERS:
            parse, reason = _PARSERS[field.dataType]
            parsed_columns[field.name] = parse(cell)
            failure_conditions[reason] |= (cell != "") & F.col(field.name).isNull()
        else:
            parsed_columns[field.name] = F.when(
                cell != "", F.replace(cell, F.lit('""'), F.lit('"'))
            )

    has_valid_header = F.col("header")
    is_malformed = F.col("cells").isNull() | (F.size("cells") != len(schema))
    rejection_reason = F.when(~has_valid_header, "header").when(is_malformed, "shape")
    for reason, condition in failure_conditions.items():
        rejection_reason = rejection_reason.when(condition, reason)
    should_parse = F.when(F.col("line_no") == 1, ~has_valid_header).otherwise(
        has_valid_header & (F.col("line") != "")
    )
    return (
        lines_df.filter(should_parse)
        .withColumn("cells", evaluate_once(cells(F.col("line"))))
        .withColumns(parsed_columns)
        .withColumn("reason", rejection_reason)
        .drop("cells")
    )


def _count_header_columns(first_line: Column) -> Column:
    """Return the number of columns in a header line, or null if the line is empty."""
    return F.when(first_line != "", F.size(F.split(first_line, ",")))


def infer_column_types(read_lines: LineReader) -> DataFrame:
    """Infer the narrowest type that fits all non-empty raw values, per file and column.

    Records whose cell count differs from the header's are ignored. Returns file_id,
    position, column_name, filled_cells and inferred_type.
    """
    has_all_columns = F.size(cells(F.col("line"))) == F.col("header")
    records_df = merge_multiline_records(
        read_lines(_count_header_columns, may_end_record),
        lambda df: df.filter(has_all_columns),
    )
    cell = F.col("cell")
    is_header = F.col("line_no") == 1
    row_cells = F.when(is_header, F.split("line", ",")).otherwise(cells(F.col("line")))
    cells_df = (
        records_df.filter(F.col("header").isNotNull() & (F.col("line") != ""))
        .withColumn("cells", evaluate_once(row_cells))
        .filter(F.size("cells") == F.col("header"))
        .select("file_id", "line_no", F.posexplode("cells").alias("place", "cell"))
    )
    type_names = ["bigint", "double", "date", "timestamp", "string"]
    type_index = (
        F.when(is_header | (cell == ""), None)
        .when(parse_integer(cell).isNotNull(), 0)
        .when(cell.rlike(r"\A[+-]?+\d++(?:\.\d++)?+\z"), 1)
        .when(parse_iso_date(cell).isNotNull(), 2)
        .when(parse_timestamp(cell).isNotNull(), 3)
        .otherwise(4)
    )
    # Use the column name as a grouping key first: aggregating strings would sort all cells.
    stats_df = (
        cells_df.withColumn("kind", evaluate_once(type_index))
        .groupBy("file_id", "place", F.when(is_header, cell).alias("name"))
        .agg(
            F.count("kind").alias("filled"),
            F.min("kind").alias("low"),
            F.max("kind").alias("high"),
        )
    )
    min_index, max_index = F.min("low"), F.max("high")
    common_type = F.when(
        (min_index == max_index) | (max_index == type_names.index("double")),
        F.lit(type_names)[max_index],
    )
    return stats_df.groupBy("file_id", (F.col("place") + 1).alias("position")).agg(
        F.max("name").alias("column_name"),
        F.sum("filled").alias("filled_cells"),
        F.coalesce(common_type, F.lit("string")).alias("inferred_type"),
    )
