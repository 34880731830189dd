"""Helpers for tag arrays. Tag comparison is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_tags(tags: Column | str) -> Column:
    """Deduplicate tags and drop null and empty ones. A null array is treated as empty."""
    empty_tags = F.array(F.lit(""), F.lit(None))
    return F.coalesce(F.array_except(tags, empty_tags), F.array().cast("array<string>"))


def tag_text(tags: Column | str) -> Column:
    """Join tags in order with ``|``, writing null elements as ``?``."""
    return F.array_join(tags, "|", "?")
