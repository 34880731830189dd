"""Split CSV lines into cells and merge records whose quoted cells span multiple lines.

A multiline record starts on a line with an odd number of quotes and can only end on the next such
line. Only those lines need sorting, so files of any size can still be read in splits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.joins import broadcast_if_small
from feedworks.operators.ordering import with_neighbours, with_running_aggregates
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.deliveries import Lines
from feedworks.sources.scratch import materialize

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"|[^",]*+)'
_WELL_QUOTED = rf"\A{_CELL}(?:,{_CELL})*+\z"
_UNCLOSED_QUOTE = rf'\A(?:{_CELL},)*+"{_INSIDE_QUOTES}\z'
_COMMA_AND_CONTENT = rf',("?+)((?<="){_INSIDE_QUOTES}|[^,]*+)\1'
_LINE_KEY = ["file_id", "line_no"]


def cells(record: Column) -> Column:
    """Split a record into cells without their outer quotes; null if a quote is stray or unclosed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_CONTENT), 2
    )
    plain_cells = F.split(record, ",")
    return F.when(~record.contains('"'), plain_cells).when(
        record.rlike(_WELL_QUOTED), quoted_cells
    )


def may_end_record(line: Column, cells_after: int = 0) -> Column:
    """Check if a line could close a multiline cell followed by at least ``cells_after`` cells."""
    return line.contains('"') & line.rlike(
        rf'\A{_INSIDE_QUOTES}"(?:,{_CELL}){{{cells_after},}}+\z'
    )


def merge_multiline_records(
    lines: Lines, filter_valid: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge each valid multiline record into one row, numbered by its first line.

    ``lines`` must have been read with `may_end_record` as the line predicate. ``filter_valid``
    keeps the well-formed candidate records. The lines of all other records are left unchanged.
    """
    lines_df = lines.rows
    if not lines.noticed:
        return lines_df
    line = F.col("line")
    has_odd_quotes = (F.regexp_count(line, F.lit('"')) % 2 == 1) & (
        F.col("line_no") > 1
    )
    boundary_flags = line.rlike(_UNCLOSED_QUOTE).alias("opens"), may_end_record(
        line
    ).alias("closes")
    boundaries_df = materialize(
        lines_df.filter(has_odd_quotes).select(*_LINE_KEY, *boundary_flags)
    )
    file_skew = detect_skewed_keys(boundaries_df, ["file_id"])
    spans_df = with_neighbours(boundaries_df, ["line_no"], file_skew).filter(
        "opens AND next.closes"
    )
    spans_df = materialize(
        spans_df.selectExpr("file_id", "line_no AS first", "next.line_no AS last")
    )
    if spans_df.isEmpty():
        return lines_df

    def explode_line_ranges(df: DataFrame) -> DataFrame:
        line_numbers = F.explode(F.sequence("first", "last")).alias("line_no")
        return broadcast_if_small(df.select("file_id", "first", "last", line_numbers))

    text = F.when(F.col("line_no") < F.col("last"), F.concat(line, "ending")).otherwise(
        line
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", text.alias("text"))))
    candidates_df = (
        lines_df.join(explode_line_ranges(spans_df), _LINE_KEY)
        .groupBy("file_id", "object_key", "header", "first", "last")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["text"], "").alias("line"),
        )
    )
    records_df = materialize(filter_valid(candidates_df).select(*candidates_df.columns))

    # A line that ends one record cannot start another, so drop every second record in a chain.
    starts_chain = ~F.col("previous.last").eqNullSafe(F.col("first"))
    chains_df = with_neighbours(records_df, ["first"], file_skew)
    chains_df = with_running_aggregates(
        chains_df, ["first"], file_skew, sums={"chain": starts_chain.cast("int")}
    )
    chain_position = F.row_number().over(
        Window.partitionBy("file_id", "chain").orderBy("first")
    )
    records_df = materialize(
        chains_df.withColumn("turn", chain_position)
        .filter("turn % 2 = 1")
        .select(*candidates_df.columns)
    )
    unmerged_df = lines_df.join(
        explode_line_ranges(records_df), _LINE_KEY, "left_anti"
    ).drop("ending")
    return unmerged_df.unionByName(records_df.drop("first", "last"))
