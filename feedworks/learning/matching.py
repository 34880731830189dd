"""Probabilistic record linkage of customer ids using the Fellegi-Sunter model.

Each field of a pair is assigned an agreement level with weight log(m / u), where m is the level's
probability among true matches and u among non-matches. Training is unsupervised: u is estimated
from value frequencies in the feed, and m and the match prior by expectation maximisation. An email
match is down-weighted by the number of ids that share the address.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import explode_rows, constant_map, total
from feedworks.model import customers
from feedworks.model.shop import Shop
from feedworks.operators.joins import salted_join
from feedworks.operators.similarity import block_pairs, near_duplicates
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.session import run_concurrently
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

# Agreement levels per field. A field that is null on either side is "missing" and has zero weight.
LEVELS = {
    "name": ("same", "one_slip", "different"),
    "email": ("same", "different"),
    "address": ("same_zip", "same_city", "different"),
}

# Two customers form a candidate pair if they match on all columns of any rule, or have
# near-duplicate names in the same zip code.
_BLOCKING_RULES = [["email"], ["name", "city"]]
_CONTACT_COLUMNS = ["name", "email", "city", "zip"]
_ITERATIONS = 50

Rates = dict[tuple[str, str], float]


def probabilistic_customer_matching(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Learn match weights for name, email and address, and score candidate pairs of customer ids.

    Candidates share an email, share a name and location, or have names within one edit in the same
    zip code. Ids with identical contact details are paired with the smallest of them, which is the
    canonical id in all other pairs. Each output row has the agreement level of each field, the
    match weight in bits and the match probability. The learned weights are stored in
    ``match_weights``.
    """
    contacts_df = customers.contact_details(Shop(spark, source).raw_customers)
    contacts_df = materialize(
        contacts_df.withColumn("city", F.concat("city", F.lit(", "), "state"))
    )
    contacts_df = materialize(
        with_group_aggregates(
            contacts_df,
            detect_skewed_keys(contacts_df, ["email"]),
            mailbox_ids=F.count("email"),
        )
    )
    pairs_df, u_probs, num_customers = run_concurrently(
        spark,
        lambda: materialize(_compare_pairs(_candidate_pairs(contacts_df), contacts_df)),
        lambda: _estimate_u_probabilities(contacts_df),
        contacts_df.count,
    )
    email_frequency = (F.col("others_at_mailbox") / max(num_customers, 1)).alias(
        "sharing"
    )
    pattern_counts = pairs_df.groupBy(*LEVELS, email_frequency).count().collect()
    pattern_counts = {tuple(row[:-1]): row[-1] for row in pattern_counts}
    m_probs, match_prior = fit_match_rates(
        pattern_counts, u_probs, math.comb(num_customers, 2)
    )
    weights = {key: math.log2(m_probs[key] / u_probs[key]) for key in m_probs}

    def get_field_weight(field: str) -> Column:
        level_weights = constant_map(
            {level: weights[field, level] for level in LEVELS[field]}
        )
        return F.coalesce(level_weights[F.col(field)], F.lit(0.0))

    match_weight = sum(map(get_field_weight, LEVELS)) - F.log2(
        1 + email_frequency / u_probs["email", "same"]
    )
    odds = F.pow(2.0, match_weight) * (match_prior / (1 - match_prior))
    scored_df = pairs_df.select(
        "customer_id_a",
        "customer_id_b",
        *(F.col(field).alias(f"{field}_agreement") for field in LEVELS),
        match_weight.alias("match_weight"),
        (odds / (1 + odds)).alias("match_probability"),
    )
    weight_rows = explode_rows(
        {
            "field": key[0],
            "level": key[1],
            "m": m_probs[key],
            "u": u_probs[key],
            "weight": weight,
        }
        for key, weight in weights.items()
    )
    with Warehouse(spark, warehouse).transaction() as tx:
        tx.replace("match_weights", spark.range(1, numPartitions=1).select(weight_rows))
        return tx.replace("customer_matches", scored_df)


def _candidate_pairs(contacts_df: DataFrame) -> DataFrame:
    eligible_df = contacts_df.filter(
        "email IS NOT NULL OR name IS NOT NULL AND nvl(city, zip) IS NOT NULL"
    )
    with_canonical_id_df = with_group_aggregates(
        eligible_df,
        detect_skewed_keys(eligible_df, _CONTACT_COLUMNS),
        id=F.min("customer_id"),
    )
    with_canonical_id_df = materialize(with_canonical_id_df)
    deduped_df = with_canonical_id_df.filter("id = customer_id")
    blocked_pairs_df, fuzzy_pairs_df = run_concurrently(
        contacts_df.sparkSession,
        lambda: block_pairs(deduped_df, "id", _BLOCKING_RULES),
        lambda: near_duplicates(
            deduped_df.select("id", "name", "zip").dropna(), "id", "name", ["zip"]
        ),
    )
    duplicate_pairs_df = with_canonical_id_df.filter("id <> customer_id").select(
        "id", "customer_id"
    )
    pairs_df = blocked_pairs_df.union(fuzzy_pairs_df.select("key_a", "key_b")).union(
        duplicate_pairs_df
    )
    return materialize(pairs_df.distinct().toDF("customer_id_a", "customer_id_b"))


def _compare_pairs(candidates_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Add each field's agreement level and the number of other ids sharing the pair's email."""
    details_df = contacts_df.select(
        "customer_id", F.struct("name", "email", "mailbox_ids", "city", "zip")
    )
    pairs_df = candidates_df
    for side, other_side in ("ab", "ba"):
        join_key = f"customer_id_{side}"
        skewed_keys = detect_skewed_keys(candidates_df, [join_key])
        pairs_df = salted_join(
            pairs_df,
            details_df.toDF(join_key, side),
            skewed_keys,
            f"customer_id_{other_side}",
            "inner",
        )

    same_name, same_email, same_zip, same_city = (
        F.col(f"a.{name}") == F.col(f"b.{name}")
        for name in ("name", "email", "zip", "city")
    )
    # Names with different digits, such as two numbered branches, are not treated as typos.
    digits_a, digits_b = (F.regexp_replace(f"{side}.name", r"\D", "") for side in "ab")
    is_typo = (F.levenshtein("a.name", "b.name", 1) == 1) & (digits_a == digits_b)
    levels = {
        "name": F.when(same_name, "same")
        .when(is_typo, "one_slip")
        .when(~same_name, "different"),
        "email": F.when(same_email, "same").when(~same_email, "different"),
        "address": F.when(same_zip, "same_zip")
        .when(same_city, "same_city")
        .when(~same_zip | ~same_city, "different"),
    }
    agreement_cols = [
        level.otherwise("missing").alias(field) for field, level in levels.items()
    ]
    other_id_count = F.when(same_email, F.col("a.mailbox_ids") - 2).otherwise(0)
    return pairs_df.select(
        *candidates_df.columns,
        *agreement_cols,
        other_id_count.alias("others_at_mailbox"),
    )


def _estimate_u_probabilities(contacts_df: DataFrame) -> Rates:
    """Estimate the probability of each agreement level for two unrelated customers.

    Identical personal emails are mostly true matches, so their frequency would overestimate u. The
    email estimate instead uses how often distinct addresses share a local part (before the "@").
    """
    fields = ["name", "email", "zip", "city"]
    counts_df = (
        contacts_df.unpivot([], fields, "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
    )
    is_email = F.col("field") == "email"
    local_part_groups = counts_df.filter(is_email).groupBy(
        F.lit("local_part"), F.substring_index("value", "@", 1)
    )
    size = F.col("count").cast("double")
    collision_rate = (total(size * (size - 1)) + 1) / (
        total(size) * (total(size) - 1) + 10
    )
    rates_by_field = dict(
        counts_df.union(local_part_groups.count())
        .groupBy("field")
        .agg(collision_rate)
        .collect()
    )
    u_name, _, u_zip, u_city, u_email = (
        rates_by_field.get(key, 0.1) for key in [*fields, "local_part"]
    )
    # Assume unrelated names are one edit apart as often as they are identical.
    level_rates = {
        "name": (u_name, u_name, max(1 - 2 * u_name, 0.01)),
        "email": (u_email, max(1 - u_email, 0.01)),
        "address": (u_zip, max(u_city - u_zip, u_zip), max(1 - u_city, 0.01)),
    }
    return {
        (field, level): rate
        for field in LEVELS
        for level, rate in zip(LEVELS[field], level_rates[field])
    }


def fit_match_rates(
    pattern_counts: Mapping[tuple, int], u_probs: Rates, total_pairs: int
) -> tuple[Rates, float]:
    """Estimate the m probabilities and the match prior from agreement pattern counts using EM.

    A pattern holds one level per field, followed by the fraction of all ids that also use the
    pair's email, which is added to the email's u probability. Non-candidate pairs are assumed to be
    non-matches. Each pattern's match count is initialized to its count in excess of chance.
    """
    observed_levels = {
        pattern: [key for key in zip(LEVELS, pattern) if key in u_probs]
        for pattern in pattern_counts
    }
    pattern_u = {
        pattern: math.prod(u_probs[key] for key in observed_levels[pattern])
        * (1 + pattern[-1] / u_probs["email", "same"])
        for pattern in pattern_counts
    }
    expected_matches = {
        pattern: max(count - total_pairs * pattern_u[pattern], 0.0)
        for pattern, count in pattern_counts.items()
    }
    for _ in range(_ITERATIONS):
        match_prior = (sum(expected_matches.values()) + 1) / (total_pairs + 2)
        level_counts = Counter(dict.fromkeys(u_probs, 1.0))
        for pattern, count in expected_matches.items():
            level_counts.update(dict.fromkeys(zip(LEVELS, pattern), count))
        m_probs = {
            (field, level): level_counts[field, level]
            / sum(level_counts[field, lvl] for lvl in LEVELS[field])
            for field, level in u_probs
        }
        for pattern, count in pattern_counts.items():
            likelihood_ratio = (
                math.prod(m_probs[key] for key in observed_levels[pattern])
                / pattern_u[pattern]
            )
            odds = match_prior / (1 - match_prior) * likelihood_ratio
            expected_matches[pattern] = count * odds / (1 + odds)
    return m_probs, match_prior
