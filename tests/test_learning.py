"""Tests for the machine learning jobs: output rows, model quality and holdout leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from feedworks.learning.forecast import forecast_volume, forecast_daily_orders
from feedworks.learning.matching import probabilistic_customer_matching
from feedworks.learning.prices import estimate_missing_prices
from feedworks.learning.recommend import recommend, recommend_skus
from feedworks.learning.repair import repair_unparsed_values
from feedworks.learning.risk import predict_cancellation, predict_customer_lapse
from feedworks.learning.segments import MEASURES, customer_segments
from tests.compare import assert_same_rows, run_statement
from tests.feeds import customer, order, write_source

JOBS = [
    estimate_missing_prices,
    predict_cancellation,
    predict_customer_lapse,
    customer_segments,
    forecast_daily_orders,
    recommend_skus,
    probabilistic_customer_matching,
    repair_unparsed_values,
]


def table(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def get_dated_orders(source, *required_columns):
    """Return clean orders that have a date, with ``age`` in days before the latest of them."""
    orders = pd.DataFrame(run_statement(source, "clean_orders"))
    orders = orders.merge(pd.DataFrame(table(source, "sku_prices")), how="left")
    orders = orders.dropna(subset=["order_date", *required_columns])
    latest_date = orders.order_date.max()
    return orders.assign(age=[(latest_date - day).days for day in orders.order_date])


def with_orders(source, folder, update_fn):
    """Write a copy of the source with ``update_fn(row)`` merged into each raw order row."""
    other_tables = {
        name: table(source, name) for name in ("raw_customers", "sku_prices")
    }
    updated_orders = [row | update_fn(row) for row in table(source, "raw_orders")]
    return write_source(folder, raw_orders=updated_orders, **other_tables)


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.fixture
def one_order(tmp_path):
    prices = [{"sku": "A-1", "product_line": "ladles", "list_price": 10.0}]
    feeds = {"raw_orders": [order(1)], "raw_customers": [customer(1)]}
    return write_source(tmp_path, sku_prices=prices, **feeds)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("source", ["awkward", "one_order", "empty"], indirect=True)
def test_edge_case_input_yields_finite_values_and_unique_rows(spark, source, job):
    rows = job(spark, source).collect()
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )
    assert len(set(rows)) == len(rows)


def test_price_estimates_meet_sku_median_baseline_without_leakage(
    spark, medium, tmp_path
):
    order_versions = pd.DataFrame(run_statement(medium, "parsed_copies"))
    latest_orders = order_versions.query("place == 1 and order_id >= 0")
    priced = latest_orders[latest_orders.unit_price > 0]
    holdout = priced[priced.order_id % 5 == 0]
    training = priced[priced.order_id % 5 != 0]
    sku_medians = holdout.sku.map(training.groupby("sku").unit_price.median())
    baseline_error = (
        (sku_medians.fillna(training.unit_price.median()) / holdout.unit_price - 1)
        .abs()
        .median()
    )

    result_df = estimate_missing_prices(spark, medium)
    estimates = result_df.toPandas()
    missing_count = latest_orders.unit_price.isna().sum()
    assert Counter(estimates.kind) == {
        "holdout": len(holdout),
        "missing": missing_count,
    }
    assert (estimates.estimated_price > 0).all()
    assert (
        estimates.estimated_price / estimates.actual_price - 1
    ).abs().median() <= baseline_error + 0.005

    updates = dict.fromkeys(holdout.order_id, {"price": "1"})
    repriced_source = with_orders(
        medium, tmp_path, lambda row: updates.get(row["order_id"], {})
    )
    rerun_df = estimate_missing_prices(spark, repriced_source)
    assert_same_rows(
        rerun_df.drop("actual_price").collect(),
        result_df.drop("actual_price").collect(),
    )


def test_cancellation_risk_ranks_holdout_without_leakage(
    spark, medium, warehouse, tmp_path
):
    orders = get_dated_orders(medium, "order_id")
    holdout_ids = set(
        orders[
            orders.status.isin(["completed", "cancelled"]) & (orders.age < 90)
        ].order_id
    )
    result_df = predict_cancellation(spark, medium, warehouse.location)
    predictions = result_df.toPandas()
    holdout = predictions[predictions.kind == "holdout"]
    open_orders = predictions[predictions.kind == "open"]
    assert set(holdout.order_id) == holdout_ids
    assert set(open_orders.order_id) == set(
        orders[orders.status.isin(["pending", "shipped"])].order_id
    )
    assert open_orders.cancelled.isna().all() and predictions.risk.between(0, 1).all()
    auc = area_under_roc(holdout.cancelled, holdout.risk)
    assert auc > 0.7
    reported_auc = warehouse.read("cancellation_risk_quality").first().area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.001)

    def cancel_holdout_order(row):
        is_completed = "completed" == (row["status"] or "").strip(" ").lower()
        return (
            {"status": "cancelled"}
            if is_completed and row["order_id"] in single_version_ids
            else {}
        )

    version_counts = Counter(row["order_id"] for row in table(medium, "raw_orders"))
    single_version_ids = {
        order_id for order_id in holdout_ids if version_counts[order_id] == 1
    }
    rerun_df = predict_cancellation(
        spark, with_orders(medium, tmp_path / "changed", cancel_holdout_order)
    )
    assert_same_rows(
        rerun_df.drop("cancelled").collect(), result_df.drop("cancelled").collect()
    )


def test_lapse_risk_ranks_customers_without_leakage(spark, medium, tmp_path):
    orders = get_dated_orders(medium, "customer_id")
    holdout = orders[orders.age < 90]
    features = orders[orders.age >= 90].groupby("customer_id").age.agg(["size", "min"])
    retained_ids = set(holdout.customer_id)
    expected = [
        (int(cust_id), n, age - 90, cust_id not in retained_ids)
        for cust_id, n, age in features.itertuples()
    ]
    result_df = predict_customer_lapse(spark, medium)
    assert_same_rows(result_df.drop("risk").collect(), expected)
    predictions = result_df.toPandas()
    assert area_under_roc(predictions.lapsed, predictions.risk) > 0.77

    version_counts = Counter(row["order_id"] for row in table(medium, "raw_orders"))
    updates = {
        order_id: {"customer_id": -1}
        for order_id in holdout.order_id
        if version_counts[order_id] == 1
    }
    source = with_orders(medium, tmp_path, lambda row: updates.get(row["order_id"], {}))
    rerun_df = predict_customer_lapse(spark, source)
    assert_same_rows(
        rerun_df.drop("lapsed").collect(), result_df.drop("lapsed").collect()
    )


@pytest.mark.parametrize("source", ["small", "medium"], indirect=True)
def test_segments_have_low_inertia_and_use_nearest_centroid(spark, source):
    totals = get_dated_orders(source, "customer_id").groupby("customer_id")
    totals = totals.agg({"age": ["min", "size"], "line_total": "sum"})
    result_df = customer_segments(spark, source)
    expected = [(int(cust_id), *measures) for cust_id, *measures in totals.itertuples()]
    assert_same_rows(result_df.drop("segment").collect(), expected)

    assignments = result_df.toPandas()
    features = np.log1p(assignments[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == assignments.segment).mean() > 0.95
    assert (
        sq_distances[assignments.index, assignments.segment].sum()
        < 0.36 * (features**2).to_numpy().sum()
    )


def test_forecast_beats_daily_mean_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    orders = get_dated_orders(source, "product_line")
    forecast = forecast_daily_orders(spark, source).toPandas()
    assert len(forecast) == 28 * orders.product_line.nunique()
    expected_counts = (
        orders[orders.age < 28].groupby(["order_date", "product_line"]).size()
    )
    reported_counts = {
        (day, line): n for day, line, n, _ in forecast.itertuples(index=False) if n
    }
    assert reported_counts == dict(expected_counts)
    daily_means = orders[orders.age >= 28].groupby("product_line").size() / (
        orders.age.max() - 27
    )
    baseline_mae = (
        (forecast.product_line.map(daily_means) - forecast.actual_orders).abs().mean()
    )
    assert (
        forecast.forecast_orders - forecast.actual_orders
    ).abs().mean() < 0.8 * baseline_mae


def test_holdout_orders_do_not_affect_forecast(spark, small, tmp_path):
    latest = get_dated_orders(small, "product_line").sort_values("age").iloc[0]
    spike_orders = [
        order(-n, sku=latest.sku, order_date=str(latest.order_date))
        for n in range(1, 50)
    ]
    raw_orders = table(small, "raw_orders") + spike_orders
    prices = table(small, "sku_prices")
    source = write_source(tmp_path, raw_orders=raw_orders, sku_prices=prices)
    baseline_df = forecast_daily_orders(spark, small).drop("actual_orders")
    spiked_df = forecast_daily_orders(spark, source).drop("actual_orders")
    assert_same_rows(spiked_df.collect(), baseline_df.collect())


def test_oldest_month_affects_forecast(spark, small, tmp_path):
    oldest = get_dated_orders(small, "product_line").sort_values("age").iloc[-1]
    spike_orders = [
        order(-n, sku=oldest.sku, order_date=str(oldest.order_date))
        for n in range(1, 200)
    ]
    raw_orders = table(small, "raw_orders") + spike_orders
    prices = table(small, "sku_prices")
    baseline, spiked = (
        forecast_daily_orders(spark, source)
        .toPandas()
        .groupby("product_line")
        .forecast_orders.sum()
        for source in (
            small,
            write_source(tmp_path, raw_orders=raw_orders, sku_prices=prices),
        )
    )
    assert (
        oldest.age > 500
        and spiked[oldest.product_line] > 1.05 * baseline[oldest.product_line]
    )


def test_forecast_captures_weekly_and_yearly_seasonality():
    weekly_history = {day: 30 if day % 7 == 5 else 100 for day in range(-420, 0)}
    assert [forecast_volume(weekly_history, day) for day in (4, 5)] == pytest.approx(
        [100, 30]
    )
    peak_history = {
        day: 2 * count if -364 <= day < -336 else count
        for day, count in weekly_history.items()
    }
    assert forecast_volume(peak_history, 14) == pytest.approx(200)


def test_recommendations_beat_popularity_baseline(spark, medium, warehouse):
    orders = get_dated_orders(medium, "customer_id", "product_line")
    training = orders[orders.age >= 90].groupby("customer_id").sku.agg(set)
    holdout = orders[orders.age < 90].groupby("customer_id").sku.agg(set)
    buyer_counts = Counter(sku for skus in training for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    result_df = recommend_skus(spark, medium, warehouse.location)
    recommended = result_df.toPandas().groupby("customer_id").sku.agg(set)
    assert set(recommended.index) == set(training.index)
    assert all(
        len(skus & buyer_counts.keys() - training[cust_id]) == 5
        for cust_id, skus in recommended.items()
    )

    new_skus = {
        cust_id: skus - training[cust_id]
        for cust_id, skus in holdout.items()
        if cust_id in training
    }
    relevant_skus = {cust_id: skus for cust_id, skus in new_skus.items() if skus}
    hits = sum(
        bool(skus & recommended[cust_id]) for cust_id, skus in relevant_skus.items()
    )
    baseline_hits = sum(
        bool(
            skus
            & set([sku for sku in popular_skus if sku not in training[cust_id]][:5])
        )
        for cust_id, skus in relevant_skus.items()
    )
    assert hits > 1.3 * baseline_hits
    metrics = warehouse.read("sku_recommendations_quality").first()
    assert metrics.hit_rate == pytest.approx(hits / len(relevant_skus), abs=0.002)


def test_candidate_pruning_matches_exhaustive_scoring(spark):
    rng = np.random.default_rng(0)
    purchases = set(
        zip(rng.integers(40, size=200).tolist(), rng.geometric(0.15, 200).tolist())
    )
    purchases |= {(99, sku) for _, sku in purchases if sku > 2}
    buyer_counts = Counter(sku for _, sku in purchases)
    line_counts = Counter(sku % 3 for _, sku in purchases)
    customer_line_counts = Counter((cust_id, sku % 3) for cust_id, sku in purchases)
    expected = []
    for cust_id in {cust_id for cust_id, _ in purchases}:
        scores = {
            sku: customer_line_counts[cust_id, sku % 3] * (count / line_counts[sku % 3])
            + count / len(purchases)
            for sku, count in buyer_counts.items()
            if (cust_id, sku) not in purchases
        }
        top_skus = sorted(scores, key=lambda sku: (-scores[sku], sku))[:5]
        expected += [(cust_id, rank, sku) for rank, sku in enumerate(top_skus, start=1)]
    rows = [(cust_id, sku, sku % 3) for cust_id, sku in purchases]
    purchases_df = spark.createDataFrame(
        rows, "customer_id bigint, sku int, product_line int"
    )
    assert_same_rows(recommend(purchases_df, 5).collect(), expected)


def test_ranking_partition_size_stays_bounded_as_customer_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "feedworks.learning.recommend._OFFERS_PER_TASK", 2600, raising=False
    )

    def get_max_partition_size(num_customers):
        purchases_df = spark.range(2 * num_customers).selectExpr(
            "id DIV 2 AS customer_id", "id % 21 AS sku", "id % 3 AS product_line"
        )
        ranked = (
            recommend(purchases_df, 5)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
        assert (
            len(ranked)
            == len(ranked.groupby(["customer_id", "position"]))
            == 5 * num_customers
        )
        return ranked.task.value_counts().max()

    assert get_max_partition_size(5000) < 1.5 * get_max_partition_size(1000)


def test_injected_duplicates_score_high_and_non_matches_score_low(
    spark, medium, tmp_path
):
    records = table(medium, "raw_customers")
    version_counts = Counter(row["customer_id"] for row in records)
    email_counts = Counter((row["email"] or "").lower().strip() for row in records)
    originals = [
        row
        for row in records
        if version_counts[row["customer_id"]] == email_counts[row["email"]] == 1
        and row["name"]
        and row["address"]
        and all(row["address"].values())
    ][:160]
    # Synthetic duplicates with a new email, a new email plus a name typo, or a new address.
    new_address = {"city": "Farby", "state": "ZZ", "zip": None}
    duplicates = []
    for index, row in enumerate(originals[:120]):
        new_email = {"email": f"again{index}@shop.example"}
        variants = [
            new_email,
            new_email | {"name": row["name"].strip() + "x"},
            {"address": new_address},
        ]
        duplicates.append(
            row | variants[index % 3] | {"customer_id": -row["customer_id"]}
        )
    # Synthetic duplicates that share only a personal email address with the original.
    email_duplicates = [
        customer(-row["customer_id"], email=row["email"]) for row in originals[120:]
    ]
    non_matches = [
        customer(10**6 + n, email="desk@shop.example", address=None) for n in range(30)
    ]
    source = write_source(
        tmp_path, raw_customers=records + duplicates + email_duplicates + non_matches
    )

    matches_df = probabilistic_customer_matching(spark, source).where(
        "match_probability > 0.5"
    )
    matched_pairs = {
        (row.customer_id_a, row.customer_id_b) for row in matches_df.collect()
    }
    assert (
        sum(
            (row["customer_id"], -row["customer_id"]) in matched_pairs
            for row in duplicates
        )
        >= 114
    )
    assert (
        sum(
            (row["customer_id"], -row["customer_id"]) in matched_pairs
            for row in email_duplicates
        )
        >= 38
    )
    assert not [pair for pair in matched_pairs if pair[1] >= 10**6]
    assert len(matched_pairs) < 0.12 * len(records)


def test_scores_all_pairs_in_block_and_downweights_frequent_emails(
    spark, small, tmp_path
):
    # Synthetic customers: a same-name non-match with the lowest ID, and emails of rising frequency.
    addresses = [
        {"city": "Eastby", "state": "QB", "zip": zip_code}
        for zip_code in (None, "1", "2", "2")
    ]
    emails = ["other@shop.example", *["ann@shop.example"] * 3]
    customers = [
        customer(-9 + n, name="Ann Lee", email=email, address=address)
        for n, (email, address) in enumerate(zip(emails, addresses))
    ]
    block_sizes = (2, 9, 10, 300)
    for size in block_sizes:
        shared_fields = {"email": f"desk{size}@shop.example", "address": None}
        customers += [customer(-1000 * size - n, **shared_fields) for n in range(size)]
    source = write_source(
        tmp_path, raw_customers=table(small, "raw_customers") + customers
    )
    scored_pairs = (
        probabilistic_customer_matching(spark, source)
        .where("customer_id_b < 0")
        .collect()
    )
    weights = {row[:2]: row.match_weight for row in scored_pairs}
    assert {pair for pair in weights if pair[0] > -10} == {
        (-9, -8),
        (-9, -7),
        (-8, -7),
        (-7, -6),
    }
    assert len(scored_pairs) == 4 + sum(size * (size - 1) // 2 for size in block_sizes)
    weight_2, weight_9, weight_10, weight_300 = (
        weights[-1000 * size - 1, -1000 * size] for size in block_sizes
    )
    assert (
        weights[-8, -7] > weights[-9, -8]
        and weight_2 > weight_9 > weight_10 > weight_300
        and weight_9 - weight_10 < 0.5
    )


def test_repairs_corrupted_values(spark, medium, tmp_path):
    # Each rule applies a synthetic corruption to a parseable value.
    corruption_rules = [
        ("price", lambda row: f"{row.price:.2f}".replace(".", ",")),
        ("price", lambda row: f"{row.price} USD"),
        ("order_date", lambda row: f"{row.order_date:%d.%m.%Y}"),
        ("order_date", lambda row: f"{row.order_date:%m/%d/%y}"),
        ("order_date", lambda row: f"{row.order_date:%d/%m/%Y}"),
        ("status", lambda row: row.status[:3] + row.status[4:]),
    ]
    orders = get_dated_orders(medium, "order_id", "list_price").query(
        "0.9 < price / list_price < 1.1"
    )
    orders = orders[
        (orders.price == orders.price.round(2))
        & orders.status.isin(["completed", "pending"])
    ]
    orders = orders[[date.day != date.month for date in orders.order_date]].sample(
        frac=1, random_state=0
    )
    updates, expected = {}, {}
    for index, row in enumerate(orders[:600].itertuples()):
        column, corrupt = corruption_rules[index % len(corruption_rules)]
        updates[row.order_id] = {column: corrupt(row)}
        expected[row.order_id, column] = str(getattr(row, column))
    source = with_orders(medium, tmp_path, lambda row: updates.get(row["order_id"], {}))

    repairs = (
        repair_unparsed_values(spark, source).dropna(subset="repaired_value").collect()
    )
    actual = {(row.order_id, row.column_name): row.repaired_value for row in repairs}
    assert sum(
        actual.get(key) == value for key, value in expected.items()
    ) > 0.95 * len(expected)
    unchanged_ids = set(orders[600:].order_id)
    assert sum(order_id in unchanged_ids for order_id, _ in actual) < 0.001 * len(
        unchanged_ids
    )


def test_infers_foreign_language_statuses_from_usage(spark, medium, tmp_path):
    # One in eleven orders has its status translated into a language made up for this test.
    translations = {
        "pending": "aspetta",
        "shipped": "partito",
        "completed": "finito",
        "cancelled": "disdetto",
    }

    def translate_status(row):
        return (
            {}
            if (row["order_id"] or 0) % 11
            else {"status": translations.get(row["status"], row["status"])}
        )

    repairs_df = repair_unparsed_values(
        spark, with_orders(medium, tmp_path, translate_status)
    )
    mappings_df = (
        repairs_df.where("rule LIKE 'used_like_%'")
        .select("repaired_value", "raw_value")
        .distinct()
    )
    assert set(translations.items()) <= set(mappings_df.collect())
