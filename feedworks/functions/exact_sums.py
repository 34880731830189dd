"""Running totals of doubles that support retraction without loss of precision.

A plain double total loses precision: add 1e18 to 12.5, subtract it again, and the 12.5 is lost.
Here a total is an array of exact decimal sums, one per magnitude band. Typical amounts fall in
band 0; each higher band covers twelve more digits, so there are at most 28 bands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BAND_SUM = "decimal(37,14)"
_BAND_RATIO = 1e12
_FIRST_INFINITE_BAND = 26


def band(amount_col: str) -> Column:
    """Return an amount's magnitude band. Positive and negative infinity each have their own."""
    return (
        F.when(F.abs(amount_col) < _BAND_RATIO, 0)
        .when(F.col(amount_col) == math.inf, _FIRST_INFINITE_BAND)
        .when(F.col(amount_col) == -math.inf, _FIRST_INFINITE_BAND + 1)
        .otherwise(F.floor(F.log(_BAND_RATIO, F.abs(amount_col))))
        .cast("int")
    )


def band_sum(amount_col: str, sign_col: str) -> Column:
    """Aggregate the amounts in one band, adding (sign 1) or retracting (sign -1) each."""
    scaled = (
        F.when(F.abs(amount_col) < _BAND_RATIO, F.col(amount_col))
        .when(F.abs(amount_col) == math.inf, F.signum(amount_col))
        .otherwise(F.col(amount_col) / F.pow(_BAND_RATIO, band(amount_col)))
    )
    return F.sum((scaled * F.col(sign_col)).try_cast("decimal(27,14)"))


def merge_band_sums(sum_col: str, sign_col: str) -> Column:
    """Aggregate like `band_sum`, but over the band sums of existing totals instead of amounts."""
    signed_sum = F.when(F.col(sign_col) > 0, F.col(sum_col)).otherwise(-F.col(sum_col))
    return F.sum(signed_sum).cast(_BAND_SUM)


def collect_band_sums(band_col: str, sum_col: str) -> Column:
    """Aggregate one row per band into a total, ignoring null and zero sums."""
    zero_padding = F.array_repeat(F.lit(0).cast(_BAND_SUM), F.col(band_col))
    single_band_total = F.when(
        F.col(sum_col) != 0, F.array_append(zero_padding, F.col(sum_col))
    )
    return F.aggregate(F.collect_list(single_band_total), _empty_total(), added)


def added(total: Column | str, change: Column | str) -> Column:
    """Add two totals band by band. The first may be null."""
    return F.zip_with(
        F.coalesce(total, _empty_total()),
        change,
        lambda left, right: F.coalesce((left + right).cast(_BAND_SUM), left, right),
    )


def value(total: Column | str) -> Column:
    """Convert a total to a double."""
    band_values = F.transform(
        total,
        lambda sum_, band: F.when(sum_ != 0, sum_ * F.pow(_BAND_RATIO, band)).otherwise(
            0.0
        ),
    )
    return F.aggregate(band_values, F.lit(0.0), lambda acc, amount: acc + amount)


def _empty_total() -> Column:
    return F.array().cast(f"array<{_BAND_SUM}>")
