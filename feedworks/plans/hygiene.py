"""Suggest fixes for inconsistent or missing customer values that split or hide reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import total
from feedworks.functions.tags import distinct_tags
from feedworks.functions.text import normalize_or_null, normalize_text
from feedworks.model.shop import Shop
from feedworks.operators.joins import salted_join
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.scratch import materialize


def tag_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find tags that differ from a more common tag only in case or surrounding whitespace.

    Tag revenue matches tags exactly, so each variant takes revenue away from its ``usual_tag``,
    the spelling with the most customers. Returns the customer count and revenue for each variant.
    """
    shop = Shop(spark, source)
    tag_stats = materialize(
        shop.current("tags")
        .join(shop.customer_totals, "customer_id", "left")
        .withColumn("tag", F.explode(distinct_tags("tags")))
        .groupBy("tag")
        .agg(
            F.count("*").alias("customer_count"),
            total("total_revenue").alias("revenue"),
        )
        .withColumn("label", normalize_text("tag"))
    )
    most_common_tag = F.max(F.struct("customer_count", "tag"))["tag"]
    canonical_tags = tag_stats.groupBy("label").agg(most_common_tag.alias("usual_tag"))
    return (
        salted_join(
            tag_stats, canonical_tags, detect_skewed_keys(tag_stats, ["label"]), "tag"
        )
        .filter(F.col("tag") != F.col("usual_tag"))
        .select("tag", "usual_tag", "customer_count", "revenue")
    )


def infer_missing_cities(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a city for customers with a zip but no city, so their revenue can be attributed.

    Uses the most frequent city among other current customers in that zip. ``votes`` is its customer
    count and ``vote_share`` its share of those with a city. Zips with no known city are omitted.
    """
    locations = materialize(
        Shop(spark, source)
        .current("city", "zip")
        .withColumns(
            {
                "city": F.nullif(F.trim("city"), F.lit("")),
                "zip": normalize_or_null("zip"),
            }
        )
        .dropna(subset="zip")
    )
    top_cities = (
        locations.dropna(subset="city")
        .groupBy("zip", "city")
        .agg(F.count("*").alias("votes"))
        .groupBy("zip")
        .agg(
            F.max(F.struct("votes", "city")).alias("winner"),
            F.sum("votes").alias("cast_votes"),
        )
        .selectExpr(
            "zip",
            "winner.city",
            "winner.votes",
            "winner.votes / cast_votes AS vote_share",
        )
    )
    missing_city = locations.filter(F.col("city").isNull()).drop("city")
    imputed = salted_join(
        missing_city,
        top_cities,
        detect_skewed_keys(missing_city, ["zip"]),
        "customer_id",
        "inner",
    )
    return imputed.select("customer_id", *top_cities.columns)
