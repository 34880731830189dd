"""Deduplicate DataFrames to one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def highest_ranked(
    df: DataFrame, keys: Sequence[str], rank: Column, **aggregates: Column
) -> DataFrame:
    """Keep the row with the highest ``rank`` per key, plus any aggregates over the key's rows.

    ``rank`` is a struct of the columns to keep, in order of precedence; nulls sort lowest and
    strings compare by code point. Fields that are not columns of ``df`` are used only for ranking.
    Null keys form one group. This is an aggregation rather than a window, so each task shuffles one
    row per key regardless of the number of duplicates, and it also works on streaming DataFrames.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    top_df = df.groupBy(*keys).agg(F.max(rank).alias("_winner"), *agg_exprs)
    rank_cols = top_df.schema["_winner"].dataType.names
    output_cols = [c for c in df.columns if c in keys or c in rank_cols]
    return top_df.select(
        *(c if c in keys else f"_winner.{c}" for c in output_cols), *aggregates
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep the full row with the highest version for each key.

    Ties are broken by the highest ``tie_breakers`` and then by the other columns in schema order,
    so the result never depends on row order or partitioning.
    """
    rank_cols = dict.fromkeys([version_col, *tie_breakers, *df.drop(*keys).columns])
    return highest_ranked(df, keys, F.struct(*rank_cols))


def rank_prefix(
    rank_cols: Sequence[str], required_cols: Iterable[str]
) -> Sequence[str]:
    """Return the prefix of ``rank_cols`` up to and including the last required column.

    Later columns only break ties between rows that are equal on all required columns. Omitting
    them gives the same values and avoids reading and shuffling them.
    """
    last_index = max(
        (rank_cols.index(c) for c in required_cols if c in rank_cols), default=0
    )
    return rank_cols[: last_index + 1]
