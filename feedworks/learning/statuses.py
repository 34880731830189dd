"""Map unrecognised order statuses to known ones based on their usage.

A naive Bayes model is trained on order versions with a known status. Its features are the statuses
of the previous and next versions, the delay from order date to update, and the age of the update.
All versions that share an unrecognised status are then classified together.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.common import constant_map
from feedworks.model import orders
from feedworks.operators.ordering import with_neighbours
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.scratch import materialize

_KNOWN_STATUSES = [
    status for status in orders.ALLOWED_STATUSES if status != orders.UNKNOWN_STATUS
]


def learn_status_mappings(raw_orders: DataFrame) -> DataFrame:
    """Predict the most likely known status for each cleaned status that is not allowed.

    Returns the cleaned status as ``label``, the prediction as ``meaning`` and its probability as
    ``certainty``.
    """
    counts = materialize(_extract_features(raw_orders).groupBy("label", "clue").count())
    # Safe to collect: durations are bucketed by powers of two, giving a few dozen features at most.
    feature_counts = {status: Counter() for status in _KNOWN_STATUSES}
    for status, feature, count in counts.filter(
        F.col("label").isin(_KNOWN_STATUSES)
    ).collect():
        feature_counts[status][feature] = count
    features = set().union(*feature_counts.values())

    def score_status(status: str) -> Column:
        smoothed_total = feature_counts[status].total() + len(features) / 2
        log_probs = constant_map(
            {
                feature: math.log(
                    (feature_counts[status][feature] + 0.5) / smoothed_total
                )
                for feature in features
            }
        )
        log_likelihood = F.sum(
            F.col("count") * log_probs.cast("map<string,double>")[F.col("clue")]
        )
        return F.struct(log_likelihood.alias("fit"), F.lit(status).alias("meaning"))

    best = F.array_max("fits")
    normaliser = F.aggregate(
        "fits", F.lit(0.0), lambda acc, x: acc + F.exp(x["fit"] - best["fit"])
    )
    return (
        counts.filter(~F.col("label").isin(*orders.ALLOWED_STATUSES))
        .groupBy("label")
        .agg(F.array(*map(score_status, _KNOWN_STATUSES)).alias("fits"))
        .select(
            "label",
            best["meaning"].alias("meaning"),
            (1 / normaliser).alias("certainty"),
        )
    )


def _extract_features(raw_orders: DataFrame) -> DataFrame:
    def bucket_days_between(start: Column, end: Column) -> Column:
        return F.floor(F.log2(F.greatest(F.datediff(end, start), F.lit(0)) + 1))

    def encode_neighbour_status(direction: str) -> Column:
        label = F.col(f"{direction}.label")
        return F.when(
            label.isNull() | label.isin(_KNOWN_STATUSES),
            F.concat_ws(" ", F.lit(direction), label),
        )

    update_date = F.col("updated_at").cast("date")
    (latest_date,) = raw_orders.agg(F.max(update_date).cast("string")).first()
    versions = raw_orders.dropna(subset="order_id").select(
        "order_id",
        "updated_at",
        orders.clean_status().alias("label"),
        F.concat(
            F.lit("delay "),
            bucket_days_between(orders.parsed("order_date"), update_date),
        ).alias("delay"),
    )
    age = F.concat(
        F.lit("age "), bucket_days_between(update_date, F.lit(latest_date).cast("date"))
    )
    features = F.array_compact(
        F.array(
            "delay",
            age,
            encode_neighbour_status("previous"),
            encode_neighbour_status("next"),
        )
    )
    versions = with_neighbours(
        versions,
        ["updated_at", "label", "delay"],
        detect_skewed_keys(raw_orders, ["order_id"]),
    )
    return versions.select("label", F.explode(features).alias("clue"))
