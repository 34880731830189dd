"""Window functions over ordered groups of any size, up to the whole table.

Spark runs each window partition in one task. To avoid that bottleneck, a skewed group is
range-partitioned into slices of consecutive rows. Each slice is windowed independently, and values
needed from other slices come from a broadcast table of about one row per shuffle task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedworks.functions.common import is_distinct_from
from feedworks.operators.skew import SkewedKeys
from feedworks.sources.scratch import materialize

# A slice is identified by its group (a struct, so that null keys join) and an increasing number.
_SLICE_COLUMNS = ["_group", "_number"]


def with_neighbours(
    df: DataFrame, order_by: Sequence[str], groups: SkewedKeys | None = None
) -> DataFrame:
    """Add the preceding and following rows in each group as the structs ``previous`` and ``next``.

    ``order_by`` sorts ascending with nulls first, and must uniquely order a group's distinct rows.
    Exact duplicates are removed. Without ``groups``, the whole table is one group.
    """
    keys = groups.columns if groups is not None else ()
    row = F.struct(*dict.fromkeys([*order_by, *df.drop(*keys).columns]))

    def apply_window(subset_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return (
            subset_df.withColumn("previous", F.lag(row).over(window))
            .filter(is_distinct_from(row, F.col("previous")))
            .withColumn("next", F.lead(row).over(window))
        )

    def apply_sliced_window(slices_df: DataFrame) -> DataFrame:
        bounds_df = slices_df.groupBy(_SLICE_COLUMNS).agg(
            F.min(row).alias("first"), F.max(row).alias("last")
        )
        neighbours_df = bounds_df.select(
            *_SLICE_COLUMNS,
            F.lag("last").over(_cross_slice_window()).alias("_before"),
            F.lead("first").over(_cross_slice_window()).alias("_after"),
        )
        return (
            apply_window(_repartition_by_slice(slices_df), _SLICE_COLUMNS)
            .join(F.broadcast(neighbours_df), _SLICE_COLUMNS)
            .select(
                *df.columns,
                F.coalesce("previous", "_before").alias("previous"),
                F.coalesce("next", "_after").alias("next"),
            )
        )

    return _dispatch_by_group_size(
        df, order_by, groups, apply_window, apply_sliced_window, distinct=True
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    groups: SkewedKeys | None = None,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, up to and including the current row.

    Without ``groups``, the whole table is one group. A running sum of 1 gives row numbers.
    """
    specs = {name: (F.sum, _null_safe_add, expr) for name, expr in (sums or {}).items()}
    specs |= {name: (F.max, F.greatest, expr) for name, expr in (maxima or {}).items()}

    def apply_window(subset_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return subset_df.withColumns(
            {
                name: agg_fn(expr).over(running_window)
                for name, (agg_fn, _, expr) in specs.items()
            }
        )

    def apply_sliced_window(slices_df: DataFrame) -> DataFrame:
        preceding = _cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
        partials_df = slices_df.groupBy(_SLICE_COLUMNS).agg(
            *(agg_fn(expr).alias(name) for name, (agg_fn, _, expr) in specs.items())
        )
        prefix_aggs = [
            agg_fn(name).over(preceding).alias(name)
            for name, (agg_fn, _, _) in specs.items()
        ]
        prefix_df = partials_df.select(
            *_SLICE_COLUMNS, F.struct(*prefix_aggs).alias("_carried")
        )
        running_aggs = [
            combine_fn(F.col(name), F.col(f"_carried.{name}")).alias(name)
            for name, (_, combine_fn, _) in specs.items()
        ]
        joined_df = apply_window(_repartition_by_slice(slices_df), _SLICE_COLUMNS).join(
            F.broadcast(prefix_df), _SLICE_COLUMNS
        )
        return joined_df.select(*df.columns, *running_aggs)

    return _dispatch_by_group_size(
        df, order_by, groups, apply_window, apply_sliced_window
    )


def _dispatch_by_group_size(
    df: DataFrame,
    order_by: Sequence[Column | str],
    groups: SkewedKeys | None,
    apply_window: Callable[[DataFrame, Sequence[str]], DataFrame],
    apply_sliced_window: Callable[[DataFrame], DataFrame],
    distinct: bool = False,
) -> DataFrame:
    """Route regular groups to ``apply_window`` and skewed groups to ``apply_sliced_window``."""

    def compute_in_slices(subset_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        slices_df = _assign_slices(
            subset_df.distinct() if distinct else subset_df, keys, order_by
        )
        is_one_slice = len(slices_df.inputFiles()) == 1
        return (
            apply_window(slices_df, _SLICE_COLUMNS).drop(*_SLICE_COLUMNS)
            if is_one_slice
            else apply_sliced_window(slices_df)
        )

    if groups is None:
        return compute_in_slices(df, ())
    if not groups:
        return apply_window(df, groups.columns)
    regular_df, skewed_df = groups.split(df)
    return apply_window(regular_df, groups.columns).unionByName(
        compute_in_slices(skewed_df, groups.columns)
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `_SLICE_COLUMNS` and materialize, as recomputing could sample different range bounds."""
    # The constant keeps the struct from being empty, which Parquet cannot store.
    slice_cols = {
        "_group": F.struct(F.lit(0), *keys),
        "_number": F.spark_partition_id(),
    }
    return materialize(df.repartitionByRange(*keys, *order_by).withColumns(slice_cols))


def _repartition_by_slice(slices_df: DataFrame) -> DataFrame:
    """Repartition by slice number. Hash partitioning would spread slices unevenly across tasks."""
    num_partitions = max(
        len(slices_df.inputFiles()),
        slices_df.sparkSession.sparkContext.defaultParallelism,
    )
    return slices_df.repartitionById(num_partitions, "_number")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_number")


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
