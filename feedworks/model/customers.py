"""Deduplicate customer records to the current version of each."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.tags import tag_text
from feedworks.functions.text import normalize_or_null
from feedworks.operators.dedup import rank_prefix, highest_ranked
from feedworks.schemas import ADDRESS

# The record with the highest version is kept; the other fields break ties, in this order.
RECORD_RANK = (
    *("record_version", "name", "email", "signup_date", "city", "state", "zip"),
    *("tag_count", "tag_list", "tags", "address"),
)

# The fields used to match customers against each other.
CONTACT_FIELDS = ("name", "email", *ADDRESS.names)


@cache
def _flat_fields() -> dict[str, Column]:
    address_cols = {name: F.col(f"address.{name}") for name in ADDRESS.names}
    return address_cols | {
        "tag_count": F.array_size("tags"),
        "tag_list": tag_text("tags"),
    }


def record_rank(required_cols: Iterable[str] = RECORD_RANK) -> Column:
    """Build a ranking struct that includes ``required_cols``; the current record ranks highest."""
    flat_cols = _flat_fields()
    rank_cols = rank_prefix(RECORD_RANK, required_cols)
    return F.struct(
        *(flat_cols[c].alias(c) if c in flat_cols else c for c in rank_cols)
    )


def drop_null_customer_ids(df: DataFrame) -> DataFrame:
    """Drop records with a null customer_id."""
    return df.filter(F.col("customer_id").isNotNull())


def current_records(df: DataFrame) -> DataFrame:
    """Return the full current record per customer, so that a join to orders cannot fan out."""
    return highest_ranked(drop_null_customer_ids(df), ["customer_id"], record_rank())


def current_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Return customer_id and the given `RECORD_RANK` fields of `current_records`.

    Reads only the required columns. With no ``fields``, returns the distinct non-null ids.
    """
    valid_df = drop_null_customer_ids(df)
    if not fields:
        return valid_df.select("customer_id").distinct()
    rank = F.struct(*rank_prefix(RECORD_RANK, fields))
    latest_df = highest_ranked(
        valid_df.withColumns(_flat_fields()), ["customer_id"], rank
    )
    return latest_df.select("customer_id", *fields)


def contact_details(df: DataFrame) -> DataFrame:
    """Return each customer's current `CONTACT_FIELDS`, after `normalize_contact_details`."""
    return normalize_contact_details(current_fields(df, *CONTACT_FIELDS))


def normalize_contact_details(df: DataFrame) -> DataFrame:
    """Normalize the `CONTACT_FIELDS` of flattened records for customer matching.

    Blank values and email placeholders such as "none" become null.
    """
    df = df.withColumn("email", F.when(F.col("email").contains("@"), F.col("email")))
    return df.withColumns({name: normalize_or_null(name) for name in CONTACT_FIELDS})


def flatten(df: DataFrame) -> DataFrame:
    """Replace address and tags with city, state, zip, tag_count and tag_list."""
    return df.withColumns(_flat_fields()).drop("address", "tags")
