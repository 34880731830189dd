"""Propose repairs for prices, dates and statuses that cleaning rejects or parses incorrectly.

A raw value can have several candidate parses. Each is scored against the distribution of the rows
that parse: the ratio of price to list price, and the days from order date to ``updated_at``.
Suspect values with the same shape then vote on their source format, which resolves values that
are ambiguous on their own. A status with no close spelling match is inferred from its usage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import explode_rows, constant_map, evaluate_once
from feedworks.functions.dates import parse_date
from feedworks.functions.money import parse_money
from feedworks.functions.text import text_shape
from feedworks.learning.evaluation import report_metrics
from feedworks.learning.statuses import learn_status_mappings
from feedworks.model import orders
from feedworks.model.shop import Shop
from feedworks.operators.joins import broadcast_if_small, salted_join, union_all
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

AS_CLEANED = "as_cleaned"

# Confidence thresholds for filling in a rejected value and for overriding one that cleaning parsed.
_TO_FILL, _TO_OVERRULE = 0.5, 0.9
_MAX_STATUS_EDITS = 2

# A parsed value is trusted if its class holds at least this share of the parsed rows.
_USUAL_SHARE = 0.05


@dataclass(frozen=True)
class _FieldSpec:
    """Rules for rewriting, parsing and classifying the raw values of one column."""

    name: str
    rewrites: dict[
        str, Column
    ]  # rule -> text in the format cleaning expects; null if inapplicable
    parse: Callable[[Column], Column]
    classify: Callable[[Column], Column]  # maps a parsed value to an integer class ID


def _price_field() -> _FieldSpec:
    """Build the price spec, which classifies a price by its ratio to the list price."""
    text = F.trim("price")
    rewrites = {
        AS_CLEANED: text,
        "decimal_comma": F.when(
            text.rlike(r"\d,\d\d?\z"), F.translate(text, ",.", ".")
        ),
        "brackets_as_minus": _replace_if_matches(text, r"\A\((.*)\)\z", "-$1"),
        "without_unit": F.when(
            text.rlike(r"\A[\p{L}\p{Sc}&&[^$]]|[\p{L}\p{Sc}&&[^$]]\z"),
            F.regexp_replace(text, r"\A[\p{L}\p{Sc}]{1,3}|[\p{L}\p{Sc}]{1,3}\z", ""),
        ),
    }

    def classify(amount: Column) -> Column:
        return _clamp(F.rint(F.log(F.try_divide(F.abs(amount), "list_price")) * 4), 40)

    return _FieldSpec("price", rewrites, parse_money, classify)


def _date_field() -> _FieldSpec:
    """Build the date spec, which classifies a date by the number of days until ``updated_at``."""
    text = F.trim("order_date")
    long_year, short_year = (
        rf"\A(\d\d?)[./-](\d\d?)[./-](\d{{{digits}}})\z" for digits in (4, 2)
    )
    rewrites = {
        AS_CLEANED: text,
        "day_first": _replace_if_matches(text, long_year, "$3-$2-$1"),
        "month_first": _replace_if_matches(
            text, r"\A(\d\d?)[.-](\d\d?)[.-](\d{4})\z", "$3-$1-$2"
        ),
        "day_first_short_year": _replace_if_matches(text, short_year, "20$3-$2-$1"),
        "month_first_short_year": _replace_if_matches(text, short_year, "20$3-$1-$2"),
        "year_first": _replace_if_matches(
            text, r"\A(\d{4})[./]?(\d\d)[./]?(\d\d)\z", "$1-$2-$3"
        ),
        "without_time": _replace_if_matches(text, r"\A(\d{4}-\d\d-\d\d)[T ].*\z", "$1"),
    }

    def classify(order_date: Column) -> Column:
        return _clamp(F.datediff(F.col("updated_at").cast("date"), order_date), 400)

    return _FieldSpec("order_date", rewrites, parse_date, classify)


def _status_field() -> _FieldSpec:
    """Build the status spec, which puts all allowed statuses in a single class."""
    status = orders.clean_status()
    rewrites = {AS_CLEANED: status}
    for label in orders.ALLOWED_STATUSES:
        edit_distance = F.levenshtein(status, F.lit(label), _MAX_STATUS_EDITS)
        rewrites[f"misspelt_{label}"] = F.when(edit_distance > 0, label)
    rewrites["blank"] = F.when(status.rlike(r"\A\s*\z"), orders.UNKNOWN_STATUS)

    def parse_status(label: Column) -> Column:
        return F.when(label.isin(*orders.ALLOWED_STATUSES), label)

    return _FieldSpec(
        "status", rewrites, parse_status, lambda label: F.when(label.isNotNull(), 0)
    )


def _replace_if_matches(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def _clamp(value: Column, bound: int) -> Column:
    clamped = F.when(value < -bound, -bound).when(value > bound, bound).otherwise(value)
    return clamped.cast("int")


def repair_unparsed_values(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Propose repairs for rejected or misparsed prices, dates and statuses in deduplicated orders.

    Returns order_id, column_name, raw_value, cleaned_value (null if rejected), repaired_value,
    rule and confidence. A rejected value with no confident candidate is listed with a null repair.
    Proposals are stored as ``value_repairs`` and never applied to ``clean_orders``.
    """
    shop = Shop(spark, source)
    product_key = F.upper(F.trim("sku")).alias("product")
    prices = (
        shop.table("sku_prices")
        .groupBy(product_key)
        .agg(F.avg("list_price").alias("list_price"))
    )
    fields = [_price_field(), _date_field(), _status_field()]
    column_names = [field.name for field in fields]
    latest_orders = (
        orders.deduplicate_orders(shop.raw_orders)
        .withColumn("product", product_key)
        .join(broadcast_if_small(prices), "product", "left")
        .select("order_id", "updated_at", "list_price", *column_names)
    )
    for field in fields:
        latest_orders = latest_orders.withColumn(
            "value", evaluate_once(field.parse(field.rewrites[AS_CLEANED]))
        )
        latest_orders = latest_orders.withColumn(
            f"{field.name}_class", field.classify(F.col("value"))
        )
    latest_orders = materialize(latest_orders.drop("value"))
    class_counts = _class_counts(latest_orders, column_names)
    suspects = materialize(
        union_all(
            _find_suspect_values(latest_orders, spec, class_counts[spec.name])
            for spec in fields
        )
    )
    with Warehouse(spark, warehouse).transaction() as tx:
        rule_votes = tx.replace("repair_rules", _count_rule_votes(suspects))
        repairs = _apply_status_mappings(
            _choose_repairs(suspects, rule_votes),
            learn_status_mappings(shop.raw_orders),
        )
        stored = tx.replace("value_repairs", repairs)
        metrics = stored.agg(
            F.count_if(F.col("cleaned_value").isNull()).alias("rejected_values"),
            F.count("cleaned_value").alias("misread_values"),
            F.count("repaired_value").alias("repaired_values"),
        )
        report_metrics(tx, "value_repairs", metrics)
    return stored


def _class_counts(df: DataFrame, column_names: list[str]) -> dict[str, Counter]:
    """Count parsed rows by column and class. Class IDs are clamped, so the result is small."""
    classes = df.select(
        explode_rows(
            {"name": name, "class": F.col(f"{name}_class")} for name in column_names
        )
    )
    counts = {name: Counter() for name in column_names}
    for name, class_id, count in (
        classes.dropna().groupBy("name", "class").count().collect()
    ):
        counts[name][class_id] = count
    return counts


def _find_suspect_values(
    df: DataFrame, field: _FieldSpec, class_counts: Counter
) -> DataFrame:
    """Return raw values outside the common classes, with candidate parses and their likelihoods."""
    shares = constant_map(
        {
            class_id: count / class_counts.total()
            for class_id, count in class_counts.items()
        }
    )
    common_classes = [
        class_id
        for class_id, count in class_counts.items()
        if count >= _USUAL_SHARE * class_counts.total()
    ]

    def get_likelihood(class_id: Column) -> Column:
        share = F.coalesce(shares.cast("map<int,double>")[class_id], F.lit(0.0))
        return F.when(class_id.isNull(), 1.0).otherwise(share + 1e-6)

    def parse_rewrite(rewrite: Column) -> Column:
        return rewrite.withField("value", field.parse(rewrite["text"]))

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            candidate["rule"].alias("rule"),
            candidate["value"].cast("string").alias("value"),
            get_likelihood(field.classify(candidate["value"])).alias("fit"),
        )

    name = field.name
    rewrites = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), text.alias("text"))
            for rule, text in field.rewrites.items()
        )
    )
    parsed = F.transform(
        F.filter(rewrites, lambda x: x["text"].isNotNull()), parse_rewrite
    )
    candidates = F.transform(
        F.filter(parsed, lambda x: x["value"].isNotNull()), score_candidate
    )
    is_suspect = F.col(name).isNotNull() & ~F.col(f"{name}_class").isin(
        common_classes
    ).eqNullSafe(True)
    return df.filter(is_suspect).select(
        "order_id",
        F.lit(name).alias("column_name"),
        F.col(name).alias("raw_value"),
        text_shape(F.trim(name)).alias("shape"),
        field.parse(field.rewrites[AS_CLEANED]).cast("string").alias("cleaned_value"),
        candidates.alias("options"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _count_rule_votes(suspects: DataFrame) -> DataFrame:
    """Return a map from rule to likelihood-weighted vote count for each column and shape."""
    candidates = suspects.select(
        "column_name",
        "shape",
        _array_sum(F.col("options.fit")).alias("all_fits"),
        F.inline("options"),
    )
    return (
        candidates.groupBy("column_name", "shape", "rule")
        .agg(F.sum(F.col("fit") / F.col("all_fits")).alias("votes"))
        .groupBy("column_name", "shape")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "votes"))).alias("votes")
        )
    )


def _choose_repairs(suspects: DataFrame, rule_votes: DataFrame) -> DataFrame:
    """Select each raw value's most likely parse, summing confidence over rules that agree on it."""
    scored = F.transform(
        "options",
        lambda candidate: F.struct(
            (candidate["fit"] * (F.col("votes")[candidate["rule"]] + 1)).alias("score"),
            candidate["rule"].alias("rule"),
            candidate["value"].alias("value"),
        ),
    )
    best = F.col("best")
    is_rejected = F.col("cleaned_value").isNull()
    matching_candidates = F.filter(
        "scored", lambda candidate: candidate["value"] == best["value"]
    )
    confidence = _array_sum(matching_candidates["score"]) / _array_sum(
        F.col("scored.score")
    )
    should_repair = F.when(is_rejected, F.col("confidence") > _TO_FILL).otherwise(
        (best["value"] != F.col("cleaned_value")) & (F.col("confidence") > _TO_OVERRULE)
    )
    skewed_keys = detect_skewed_keys(suspects, ["column_name", "shape"])
    return (
        salted_join(suspects, rule_votes, skewed_keys, "order_id")
        .withColumn("scored", scored)
        .withColumn("best", F.array_max("scored"))
        .withColumn("confidence", F.when(best.isNotNull(), confidence))
        .filter(is_rejected | should_repair)
        .select(
            "order_id",
            "column_name",
            "raw_value",
            "cleaned_value",
            F.when(should_repair, best["value"]).alias("repaired_value"),
            F.when(should_repair, best["rule"]).alias("rule"),
            F.when(should_repair, F.col("confidence")).alias("confidence"),
        )
    )


def _apply_status_mappings(repairs: DataFrame, mappings: DataFrame) -> DataFrame:
    """Propose high-confidence learned mappings for statuses that no spelling rule repairs."""
    is_unrepaired_status = (F.col("column_name") == "status") & F.col(
        "repaired_value"
    ).isNull()
    confident_mappings = broadcast_if_small(
        mappings.filter(F.col("certainty") > _TO_OVERRULE)
    )
    proposals = {
        "repaired_value": F.col("meaning"),
        "rule": F.concat(F.lit("used_like_"), "meaning"),
        "confidence": F.col("certainty"),
    }
    return (
        repairs.withColumn(
            "label", F.when(is_unrepaired_status, orders.clean_status("raw_value"))
        )
        .join(confident_mappings, "label", "left")
        .withColumns(
            {name: F.coalesce(name, value) for name, value in proposals.items()}
        )
        .select(*repairs.columns)
    )
