"""Find ranges of missing values in an integer column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.ordering import with_neighbours


def find_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the maximal gaps between a column's values as gap_start, gap_end and missing_ids.

    Values are first packed into a bitmap of 64-bit words, which removes duplicates and compresses
    dense ranges before the shuffle. The cost is independent of gap length.
    """
    value = F.col(column).cast("bigint")
    bitmap_df = (
        df.filter(value.isNotNull())
        .groupBy(value.bitwiseAND(-64).alias("base"))
        .agg(F.bit_or(_shift_left(1, value.bitwiseAND(63))).alias("bits"))
    )
    # A gap can only end at a set bit whose lower neighbour is unset. It starts after the highest
    # set bit below that position, in either the same word or the previous one.
    bits, bit_index = F.col("bits"), F.col("at")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    lower_bits = bits.bitwiseAND(F.bitwise_not(_shift_left(-1, bit_index)))
    previous_value = F.when(
        lower_bits != 0, F.col("base") + _highest_bit(lower_bits)
    ).otherwise(F.col("previous.base") + _highest_bit(F.col("previous.bits")))
    return (
        with_neighbours(bitmap_df, ["base"])
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get(run_starts, bit_index) == 1)
        .select(
            (previous_value + 1).alias("gap_start"),
            (F.col("base") + bit_index).alias("present"),
        )
        .filter(F.col("gap_start") < F.col("present"))
        .select(
            "gap_start",
            (F.col("present") - 1).alias("gap_end"),
            F.try_subtract("present", "gap_start").alias("missing_ids"),
        )
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(value).cast("bigint"), num_bits.cast("int")
    )


def _highest_bit(bits: Column) -> Column:
    return F.length(F.bin(bits)) - 1
