"""Deterministic pseudorandom sampling based on a hash of the row key, a salt and a seed.

Unlike ``rand()``, results are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    hash_value = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def uniform_int(sample: Column, bound: int) -> Column:
    """Map a uniform sample to a uniformly distributed integer from 0 to ``bound - 1``."""
    return F.floor(sample * bound)


def weighted_choice(sample: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform sample to a label, with probability proportional to its weight."""
    total_weight = sum(weights.values())
    cumulative_weight = 0.0
    branches = []
    for label, weight in weights.items():
        cumulative_weight += weight
        branches.append(F.when(sample < cumulative_weight / total_weight, label))
    return F.coalesce(*branches, F.lit(label))


def select_by(label: Column, options: Mapping[str, Column]) -> Column:
    """Select the option whose key equals ``label``."""
    return F.coalesce(
        *(F.when(label == name, value) for name, value in options.items())
    )
