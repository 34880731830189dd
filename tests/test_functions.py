"""Test the parsers against pure Python reference implementations. Malformed inputs are synthetic."""

import math
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedworks.functions import exact_sums
from feedworks.functions.dates import (
    hour_start,
    parse_date,
    seconds_between,
    whole_seconds,
)
from feedworks.functions.money import parse_cents, parse_money
from feedworks.model.orders import clean_status
from tests import feeds


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def mutate_texts(texts, alphabet, count=3000):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(texts)
        index = rng.randrange(len(text) + 1)
        yield text[:index] + rng.choice(["", *alphabet]) + text[
            index + rng.randrange(2) :
        ]


def reference_parse_money(text):
    text = re.sub("[$,|]", "", text or "").strip(" ")
    try:
        amount = float(text)
    except ValueError:
        return None
    return (
        amount
        if set(text) <= set("0123456789+-.eE") and math.isfinite(amount)
        else None
    )


def reference_parse_date(text):
    text = (text or "").strip(" ")
    for date_format in ("%d-%b-%Y", "%Y-%m-%d", "%m/%d/%Y"):
        try:
            return None if " " in text else datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_money_matches_reference(spark, any_ansi_mode):
    texts = {
        *feeds.GOOD_PRICES,
        *feeds.BAD_PRICES,
        *mutate_texts(feeds.GOOD_PRICES, "$,|.-+eEdf 09\t"),
    }
    assert apply_to_values(spark, parse_money, texts) == {
        text: reference_parse_money(text) for text in texts
    }


def test_parse_date_matches_reference(spark, any_ansi_mode):
    texts = {
        *feeds.GOOD_DATES,
        *feeds.BAD_DATES,
        *mutate_texts(feeds.GOOD_DATES, "/-0139 yM,"),
    }
    assert apply_to_values(spark, parse_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_slash_dates_are_parsed_month_first(spark):
    assert apply_to_values(spark, parse_date, ["03/02/2024"]) == {
        "03/02/2024": date(2024, 3, 2)
    }


def test_parse_cents_is_exact_and_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-$2.675": Decimal("-2.68"),
        "1.004E+02": Decimal("100.40"),
        "0.004999999999999999999999": Decimal("0.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1e300": None,
        "0e99": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "NaN": None,
    }
    assert apply_to_values(spark, parse_cents, expected) == expected


def test_blank_status_maps_to_unknown_only_when_enabled(spark):
    expected = {None: "unknown", "  ": "", " ANNULÉ ": "annulé", "Done\t": "done\t"}
    assert apply_to_values(spark, lambda _: clean_status("value"), expected) == expected
    actual = apply_to_values(
        spark, lambda _: clean_status("value", blank_is_unknown=True), expected
    )
    assert actual == expected | {"  ": "unknown"}


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    hours = apply_to_values(spark, hour_start, [dst_gap_ts], "timestamp_ntz")
    assert hours == {dst_gap_ts: datetime(2025, 3, 9, 2)}
    truncated = apply_to_values(spark, whole_seconds, [dst_gap_ts], "timestamp_ntz")
    assert truncated == {dst_gap_ts: datetime(2025, 3, 9, 2, 30)}
    end_ts = F.lit("2025-03-09 03:30:00").cast("timestamp_ntz")
    durations = apply_to_values(
        spark, lambda ts: seconds_between(ts, end_ts), [dst_gap_ts], "timestamp_ntz"
    )
    assert durations == {dst_gap_ts: Decimal("3599.999999")}


@pytest.mark.parametrize("passing", [0.1, 1e12, 3e18, -1e300, math.inf, -math.inf])
def test_retracting_an_amount_restores_exact_total(spark, passing):
    rows = [("kept", 12.5, 1), ("given", passing, 1), ("taken", passing, -1)]
    totals = (
        spark.createDataFrame(rows, "step string, amount double, sign int")
        .groupBy("step", exact_sums.band("amount").alias("band"))
        .agg(exact_sums.band_sum("amount", "sign").alias("sum"))
        .groupBy("step")
        .agg(exact_sums.collect_band_sums("band", "sum").alias("total"))
        .agg(
            *(
                F.max_by("total", F.col("step") == step).alias(step)
                for step, _, _ in rows
            )
        )
        .withColumn("during", exact_sums.added("kept", "given"))
        .withColumn("after", exact_sums.added("during", "taken"))
        .select(exact_sums.value("during"), exact_sums.value("after"))
        .first()
    )
    assert tuple(totals) == (pytest.approx(12.5 + passing), 12.5)
