"""Inject realistic data-quality issues into a clean table of any size.

All randomness is derived from the row key and a seed, so results are reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.draws import uniform_int, select_by, uniform, weighted_choice
from feedworks.operators.ordering import with_running_aggregates


def randomize_format(
    df: DataFrame,
    key: str,
    column: str,
    formats: Callable[[Column], Mapping[str, Column]],
    weights: Mapping[str, float],
    seed: int,
) -> DataFrame:
    """Render a column as a string in a randomly chosen format, recording its name in ``style``."""
    styled_df = df.withColumn(
        "style", weighted_choice(uniform(seed, column, key), weights)
    )
    return styled_df.withColumn(
        column, select_by(F.col("style"), formats(F.col(column)))
    )


def blank_values(
    df: DataFrame, key: str, fractions: Mapping[str, float], seed: int
) -> DataFrame:
    """Set a fraction of the values in each given column or struct field to null.

    Adds a ``blanked`` array with the column_name, key_id and old_value of each nulled value.
    """
    null_masks = {
        path: F.col(path).isNotNull() & (uniform(seed, f"blank {path}", key) < fraction)
        for path, fraction in fractions.items()
    }
    audit_entries = [
        F.when(
            is_selected,
            F.struct(
                F.lit(path.rpartition(".")[2]).alias("column_name"),
                F.col(key).alias("key_id"),
                F.col(path).cast("string").alias("old_value"),
            ),
        )
        for path, is_selected in null_masks.items()
    ]
    df = df.withColumn("blanked", F.array_compact(F.array(*audit_entries)))
    for path, is_selected in null_masks.items():
        column, _, field = path.partition(".")
        value = F.when(~is_selected, F.col(path))
        df = df.withColumn(
            column, F.col(column).withField(field, value) if field else value
        )
    return df


def resend(
    df: DataFrame,
    key: str,
    time_col: str,
    fraction: float,
    max_hours: int,
    resample_values: Mapping[str, list[str]],
    seed: int,
) -> DataFrame:
    """Duplicate a fraction of the rows, half of them twice, numbering the copies in ``copy_no``.

    Each duplicate's ``time_col`` is 1 to ``max_hours`` whole hours after the original's, and each
    column in ``resample_values`` is resampled from the values listed for it.
    """
    rand = uniform(seed, "resend", key)
    num_resends = F.when(rand < fraction / 2, 2).when(rand < fraction, 1).otherwise(0)
    delay = (
        uniform_int(uniform(seed, "delay", key, "copy_no"), max_hours).cast("int") + 1
    )
    updates = {time_col: F.col(time_col) + F.make_dt_interval(hours=delay)} | {
        name: weighted_choice(
            uniform(seed, name, key, "copy_no"), dict.fromkeys(values, 1)
        )
        for name, values in resample_values.items()
    }
    is_resend = F.col("copy_no") > 0
    return df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), num_resends))
    ).withColumns(
        {
            name: F.when(is_resend, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def sample_tags(df: DataFrame, key: str, tags_df: DataFrame, seed: int) -> DataFrame:
    """Add a ``tags`` array of zero to three distinct values sampled from ``tags_df.tag``.

    Tags are indexed and joined to each row's sampled indices, so ``tags_df`` can be any size.
    """
    indexed_tags = with_running_aggregates(tags_df, ["tag"], sums={"number": F.lit(1)})
    num_tags = indexed_tags.count()

    def rand_int(salt: str, bound: int) -> Column:
        return uniform_int(uniform(seed, salt, key), max(bound, 1))

    # The second and third tags use distinct offsets from the first, modulo the number of tags.
    second = rand_int("second tag", num_tags - 1) + 1
    third = rand_int("third tag", num_tags - 2) + 1
    offsets = F.array(F.lit(0), second, third + (third >= second).cast("int"))
    selected = F.slice(
        offsets, 1, F.least(rand_int("tag count", 4), F.lit(num_tags)).cast("int")
    )
    tag_index = (
        F.pmod(rand_int("first tag", num_tags) + F.col("step"), F.lit(max(num_tags, 1)))
        + 1
    )
    return (
        df.withColumn("step", F.explode_outer(selected))
        .withColumn("number", tag_index)
        .join(indexed_tags, "number", "left")
        .groupBy(*df.columns)
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
