"""String normalization, label formatting and integer parsing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))


def normalize_or_null(text: Column | str) -> Column:
    """Apply `normalize_text` and convert empty results to null so that blanks never match."""
    return F.nullif(normalize_text(text), F.lit(""))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if invalid, padded or out of range."""
    return F.when(text.rlike(r"\A[+-]?+\d++\z"), text).try_cast("bigint")


def text_shape(text: Column | str) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``A``."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, mask_chars)


def label_spellings(label: Column) -> dict[str, Column]:
    """Return the label in each source format, keyed by style. Only ASCII letters change case."""
    upper = F.translate(label, string.ascii_lowercase, string.ascii_uppercase)
    capitalized = F.concat(F.substring(upper, 1, 1), F.substr(label, F.lit(2)))
    padded = F.concat(F.lit(" "), capitalized, F.lit(" "))
    return {"plain": label, "capital": capitalized, "upper": upper, "padded": padded}
