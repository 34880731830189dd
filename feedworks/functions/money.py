"""Parsing and formatting of monetary amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formatting characters in source amounts that are stripped before parsing.
IGNORED_CHARACTERS = "$,|"

# Spark's casts validate numeric syntax, but would also accept tabs, "NaN", "12d" and "0x1p3".
_ONLY_MONEY_CHARACTERS = rf"\A[-+.0-9eE {IGNORED_CHARACTERS}]++\z"


def _number_text(text: Column) -> Column:
    """Strip formatting characters for a numeric cast; return null if any character is invalid.

    Leading and trailing spaces are left in place because the cast ignores them.
    """
    numeric_text = F.when(text.rlike(_ONLY_MONEY_CHARACTERS), text)
    for character in IGNORED_CHARACTERS:
        numeric_text = F.replace(numeric_text, F.lit(character))
    return numeric_text


def parse_money(text: Column) -> Column:
    """Parse text such as ``" $1,209.50"`` as a double, returning null if invalid or non-finite."""
    amount = _number_text(text).try_cast("double")
    return F.nullif(F.nullif(amount, F.lit(math.inf)), F.lit(-math.inf))


def parse_cents(text: Column) -> Column:
    """Parse an amount as an exact decimal, rounding to cents with ties away from zero.

    Return null if the amount is invalid or has more than 16 digits before the decimal point.
    """
    numeric_text = _number_text(text)
    # The decimal cast cannot handle extreme exponents, as in "0e99" or "1e-999999999".
    is_near_zero = F.abs(numeric_text.try_cast("double")) < 0.001
    return F.when(is_near_zero, "0").otherwise(numeric_text).try_cast("decimal(18,2)")


def money_spellings(amount: Column) -> dict[str, Column]:
    """Return the amount in each source format, keyed by style. Non-finite amounts give null."""
    grouped = F.format_number(F.when(F.abs(amount) < math.inf, F.round(amount, 2)), 2)
    plain = F.replace(grouped, F.lit(","))
    return {
        "grouped": F.concat(F.lit("$"), grouped),
        "plain": plain,
        "padded": F.concat(F.lit("  "), plain, F.lit(" ")),
        "dollar": F.concat(F.lit("$"), plain),
    }
