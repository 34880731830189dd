"""Test that generated dirty feeds have the expected distributions and cleaning restores the source."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedworks import Shop
from feedworks.functions.dates import parse_date
from feedworks.functions.money import parse_money
from feedworks.model.orders import clean_status
from feedworks.plans import build, trial_data
from feedworks.sources.tables import read_table
from tests.compare import assert_same_rows, run_statement
from tests.feeds import write_source


def assert_approx_count(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 1


def assert_proportions(labels, weights):
    counts = Counter(labels)
    assert counts.keys() == weights.keys()
    for label, weight in weights.items():
        assert_approx_count(
            counts[label], counts.total() * weight / sum(weights.values())
        )


@pytest.fixture
def odd_orders(tmp_path):
    amounts = [-1234.5, 0.0, -0.001, 999.996, 1e15, None, math.nan, math.inf] * 40
    dates = [datetime(2025, 3, 9, 2, 30), None, datetime(987, 6, 5)]
    rows = [
        {"o_orderkey": key, "o_totalprice": amount, "o_orderdate": dates[key % 3]}
        for key, amount in enumerate(amounts)
    ]
    return write_source(tmp_path, orders=rows)


@pytest.mark.parametrize("source", ["medium", "odd_orders"], indirect=True)
def test_money_formats_round_trip(spark, source):
    patterns = {
        "grouped": r"\$-?\d{1,3}(,\d{3})*\.\d\d",
        "plain": r"-?\d+\.\d\d",
        "padded": r"  -?\d+\.\d\d ",
        "dollar": r"\$-?\d+\.\d\d",
    }
    source_df = read_table(spark, source, "orders")
    amounts = dict(source_df.select("o_orderkey", "o_totalprice").collect())
    formatted_df = trial_data.vary_money_text(spark, source)
    rows = formatted_df.select("*", parse_money(F.col("price"))).collect()
    assert len(rows) == len(amounts)
    assert_proportions(
        [row.style for row in rows], dict(zip(patterns, [55, 25, 12, 8]))
    )
    for order_id, style, text, parsed in rows:
        if amounts[order_id] is None or not math.isfinite(amounts[order_id]):
            assert text is None
        else:
            assert re.fullmatch(patterns[style], text) and parsed == round(
                amounts[order_id], 2
            )


@pytest.mark.parametrize("source", ["medium", "odd_orders"], indirect=True)
def test_date_formats_round_trip(spark, source):
    patterns = {
        "named": r"\d\d-[A-Z][a-z]{2}-\d{4}",
        "iso": r"\d{4}-\d\d-\d\d",
        "us": r"\d\d/\d\d/\d{4}",
    }
    formatted_df = trial_data.vary_date_text(spark, source)
    rows = formatted_df.select("*", parse_date(F.col("order_date"))).collect()
    assert_proportions([row.style for row in rows], {"named": 50, "iso": 30, "us": 20})
    for _, date, style, text, parsed in rows:
        assert parsed == date and (
            re.fullmatch(patterns[style], text) if date else text is None
        )


@pytest.mark.parametrize("source", ["medium", "awkward"], indirect=True)
def test_status_labels_round_trip(spark, source):
    formatted_df = trial_data.vary_status_labels(spark, source)
    rows = formatted_df.select("*", clean_status("varied_status")).collect()
    assert len(rows) == len(run_statement(source, "clean_orders"))
    assert_proportions(
        [row.style for row in rows], {"plain": 4, "capital": 1, "upper": 1, "padded": 1}
    )
    for _, status, style, text, cleaned in rows:
        upper = status.encode().upper().decode()
        capitalized = upper[:1] + status[1:]
        styles = {
            "plain": status,
            "capital": capitalized,
            "upper": upper,
            "padded": f" {capitalized} ",
        }
        assert (text, cleaned) == (styles[style], status)


@pytest.mark.parametrize("source", ["medium", "odd_orders"], indirect=True)
def test_resent_orders_are_later_versions_of_originals(spark, source):
    rows = trial_data.resend_orders(spark, source).collect()
    originals = {row.order_id: row for row in rows if row.copy_no == 0}
    columns = ["o_orderkey", F.lit(0), "o_custkey", "o_orderstatus", "o_orderdate"]
    source_df = read_table(spark, source, "orders").select(columns)
    assert_same_rows(originals.values(), source_df.collect())
    assert_proportions([row.copy_no for row in rows], {0: 1, 1: 0.06, 2: 0.03})
    for resent in (row for row in rows if row.copy_no):
        original = originals[resent.order_id]
        times = [
            original.updated_at and original.updated_at + timedelta(hours=n)
            for n in range(1, 73)
        ]
        assert resent.customer_id == original.customer_id and resent.updated_at in times
        assert resent.status in ("completed", "Completed", "shipped", "SHIPPED")


def test_generated_data_depends_only_on_key_and_seed(spark, small, tmp_path):
    repartitioned_df = read_table(spark, small, "orders").repartition(5)
    repartitioned_df.write.parquet(str(tmp_path / "orders.parquet"))
    baseline = trial_data.resend_orders(spark, small).collect()
    assert_same_rows(trial_data.resend_orders(spark, str(tmp_path)).collect(), baseline)
    assert set(trial_data.resend_orders(spark, small, seed=1).collect()) != set(
        baseline
    )


@pytest.mark.parametrize("source", ["medium", "awkward", "empty"], indirect=True)
def test_injected_nulls_match_report(spark, source, warehouse):
    report = trial_data.inject_nulls(spark, source, warehouse.location).collect()
    shop, differences = Shop(spark, source), []
    orders_with_id = shop.orders_deduped.dropna(subset="order_id")
    feeds = [
        (
            "spoiled_orders",
            orders_with_id,
            {"customer_id": 0.02, "quantity": 0.015, "price": 0.015},
        ),
        (
            "spoiled_customers",
            shop.current_customers,
            {"address.zip": 0.08, "address.city": 0.03},
        ),
    ]
    for name, original_df, null_rates in feeds:
        dirty_df = warehouse.read(name)
        assert dirty_df.dtypes == original_df.dtypes
        paths = [
            column.replace("address", "address.*") for column in original_df.columns
        ]
        dirty_by_id = {row[0]: row for row in dirty_df.select(paths).collect()}
        for row in original_df.select(paths).collect():
            for column, value in row.asDict().items():
                assert dirty_by_id[row[0]][column] in (value, None)
                if dirty_by_id[row[0]][column] != value:
                    differences.append((column, row[0], str(value)))
        for path, rate in null_rates.items():
            null_count = sum(
                row.column_name == path.rpartition(".")[2] for row in report
            )
            assert_approx_count(
                null_count, rate * original_df.filter(F.col(path).isNotNull()).count()
            )
    assert_same_rows(report, differences)


@pytest.mark.parametrize("segments", [[None], ["A", None], ["A", "B"], list("ABCDE")])
def test_second_customer_versions_differ_only_in_resampled_tags(
    spark, tmp_path, segments
):
    customers = [
        {
            "c_custkey": key,
            "c_nationkey": key % 2,
            "c_mktsegment": segments[key % len(segments)],
        }
        for key in range(2000)
    ]
    source = write_source(
        tmp_path, customer=customers, nation=[{"n_nationkey": 1, "n_name": "PERU"}]
    )
    rows = trial_data.version_customers(spark, source).collect()
    states = [None, "PERU"]
    available_tags = set(segments) - {None}
    assert_same_rows(
        [row for row in rows if row.record_version == 1],
        [
            (key, 1, None, states[key % 2], row["c_mktsegment"] or "")
            for key, row in enumerate(customers)
        ],
    )
    second_versions = [row for row in rows if row.record_version == 2]
    assert_approx_count(len(second_versions), 100)
    assert all(row.state == states[row.customer_id % 2] for row in second_versions)
    sampled_tags = [row.tag_list.replace("|", "") for row in second_versions]
    assert all(len(set(tags)) == len(tags) for tags in sampled_tags)
    assert set("".join(sampled_tags)) == available_tags
    assert set(map(len, sampled_tags)) == set(range(min(len(available_tags), 3) + 1))


def test_rebuild_from_trial_feeds_recovers_clean_tables(
    spark, small, tmp_path, warehouse
):
    location = str(tmp_path / "trial")
    report = trial_data.publish_trial_feeds(spark, small, location)
    profile = {row.feed: row for row in report.collect()}
    originals = {
        row.o_orderkey: row for row in read_table(spark, small, "orders").collect()
    }
    assert profile["orders"].distinct_keys == len(originals)
    assert_approx_count(
        profile["orders"].repeated_keys, trial_data.RESENT_FRACTION * len(originals)
    )
    assert (
        profile["customers"].distinct_keys
        == read_table(spark, small, "customer").count()
    )

    counts = build.rebuild_warehouse(
        spark, location, warehouse.location, *profile, json_lines=True
    )
    counts = dict(counts.collect())
    assert [counts[name] for name in build.RAW_TABLES] == [
        row.row_count for row in profile.values()
    ]
    clean_orders = warehouse.read("clean_orders").collect()
    assert_approx_count(len(originals) - len(clean_orders), 0.03 * len(originals))
    for row in clean_orders:
        original = originals[row.order_id]
        assert row.line_total == round(original.o_totalprice, 2)
        assert row.order_date == original.o_orderdate.date()
        assert row.customer_id in (original.o_custkey, None)
        assert row.status in trial_data.STATUS_CODES.values()
    summary = warehouse.read("customer_order_summary").collect()
    assert sum(row.order_count for row in summary) == len(clean_orders)


@pytest.mark.parametrize(
    "source, share",
    [("medium", 0.1), ("awkward", 0.5), ("awkward", 1.0)],
    indirect=["source"],
)
def test_sampled_customer_summaries_match_full_dataset(spark, source, share, warehouse):
    all_rows = run_statement(source, "customer_order_summary")
    result = trial_data.sample_customer_feeds(
        spark, source, warehouse.location, share=share
    )
    sample = result.collect()
    sampled_ids = {row.customer_id for row in sample}
    assert_same_rows(
        sample, [row.values() for row in all_rows if row["customer_id"] in sampled_ids]
    )
    assert_approx_count(len(sample), share * len(all_rows))
    for name in ("raw_orders", "raw_customers"):
        assert warehouse.read(name).dtypes == read_table(spark, source, name).dtypes
