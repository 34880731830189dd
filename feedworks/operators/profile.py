"""Exact profiling metrics for a table's keys and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from feedworks.functions.common import explode_rows, total
from feedworks.operators.joins import union_all


def key_profile(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row with the row count and the null, distinct and duplicate key counts."""
    has_key = F.col(key).isNotNull()
    frequency = F.col("count")
    key_counts = rows.groupBy(key).count()
    return key_counts.agg(
        total(frequency).alias("row_count"),
        total(F.when(~has_key, frequency)).alias("null_key_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(has_key & (frequency > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(has_key, frequency)), F.lit(0)).alias("max_copies"),
    )


def repeated_keys(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return key_id, row_count and version_count for each duplicate key."""
    version_counts = rows.groupBy(key, version).count()
    return (
        version_counts.groupBy(F.col(key).alias("key_id"))
        .agg(F.sum("count").alias("row_count"), F.count(version).alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def contested_keys(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return key_id, tied_rows and variants for keys whose latest version has conflicting rows."""
    variants = rows.filter(F.col(key).isNotNull()).groupBy(*rows.columns).count()
    version_counts = variants.groupBy(key, version).agg(
        F.sum("count").alias("tied_rows"), F.count("*").alias("variants")
    )
    # max_by ignores null versions, so fall back to max when a key's only version is null.
    latest = [
        F.coalesce(F.max_by(name, version), F.max(name)).alias(name)
        for name in ("tied_rows", "variants")
    ]
    return (
        version_counts.groupBy(F.col(key).alias("key_id"))
        .agg(*latest)
        .filter("variants > 1")
    )


def row_differences(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Compare two tables as multisets, so duplicate rows are counted.

    Returns a single row with expected_rows, found_rows, missing_rows and extra_rows.
    """
    is_actual = F.col("_is_found").isNotNull()
    row_counts = (
        union_all([expected_df, actual_df.withColumn("_is_found", F.lit(True))])
        .groupBy(*expected_df.columns)
        .agg(
            F.count_if(~is_actual).alias("_expected"),
            F.count_if(is_actual).alias("_found"),
        )
    )
    count_diff = F.col("_found") - F.col("_expected")
    return row_counts.agg(
        total("_expected").alias("expected_rows"),
        total("_found").alias("found_rows"),
        total(F.when(count_diff < 0, -count_diff)).alias("missing_rows"),
        total(F.when(count_diff > 0, count_diff)).alias("extra_rows"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length for each column.

    Structs are profiled per field, and arrays over their elements.
    """
    scalar_paths, arrays = [], []
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType):
            arrays.append(field.name)
        elif isinstance(field.dataType, StructType):
            scalar_paths += [
                f"{field.name}.{subfield}" for subfield in field.dataType.names
            ]
        else:
            scalar_paths.append(field.name)
    array_stats = [
        _profile_scalars(rows.select(F.explode(col).alias(col)), [col])
        for col in arrays
    ]
    return union_all([_profile_scalars(rows, scalar_paths), *array_stats])


def _profile_scalars(rows: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Profile scalar columns in one scan by unpivoting them into one value column per data type."""
    dtypes = [field.dataType for field in rows.select(*paths).schema]
    value_cols = {
        dtype: dtype.typeName() + "_value" for dtype in [StringType(), *dtypes]
    }
    unpivoted_df = rows.select(
        explode_rows(
            {"column": index}
            | {
                name: F.col(path) if dtype == source_dtype else F.lit(None).cast(dtype)
                for dtype, name in value_cols.items()
            }
            for index, (path, source_dtype) in enumerate(zip(paths, dtypes))
        )
    )
    text = F.col(value_cols[StringType()])
    frequency = F.col("count")
    has_value = F.greatest(
        F.lit(False), *(F.col(name).isNotNull() for name in value_cols.values())
    )
    metrics = F.struct(
        F.sum(frequency).alias("value_count"),
        F.sum(F.when(~has_value, frequency)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.sum(F.when(F.trim(text) == "", frequency)).alias("blank_count"),
        F.max(F.length(text)).alias("max_length"),
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    per_column = value_counts.groupBy("column").agg(metrics.alias("measures"))
    # Collect the few results into a single map so columns with no values still get an output row.
    metrics_df = per_column.agg(
        F.map_from_entries(F.collect_list(F.struct("*"))).alias("found")
    )
    profile_df = metrics_df.select(
        explode_rows(
            {
                "column_name": path,
                "is_text": dtype == StringType(),
                "of": F.col("found")[index],
            }
            for index, (path, dtype) in enumerate(zip(paths, dtypes))
        )
    )
    count_cols = ("value_count", "null_count", "distinct_count")
    return profile_df.select(
        "column_name",
        *(F.coalesce(f"of.{name}", F.lit(0)).alias(name) for name in count_cols),
        F.when(F.col("is_text"), F.coalesce("of.blank_count", F.lit(0))).alias(
            "blank_count"
        ),
        "of.max_length",
    )
