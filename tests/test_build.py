"""Tests for the warehouse build and its policies, on a dataset small enough to verify by hand."""

import json
import os

import pytest

from feedworks import Shop
from feedworks.model import orders, revenue
from feedworks.plans import audits, build, landing, reports, transforms
from tests.compare import assert_same_rows
from tests.feeds import HEADER, customer, order, write_source

ORDERS = [
    order(1, 1, status="pending"),
    order(1, 1, hours=5, quantity=2),
    order(2, 1, price=" $1,200.50"),
    order(3, 1),
    order(3, 2, hours=1, status="cancelled"),
    order(4, 2),
    order(4, 2, hours=1, price=None),
    order(5, None, quantity=3),
    order(6, 99, quantity=-1),
    order(7, 0),
    order(None, 2, price="1"),
    order(None, 2, hours=1, price="2"),
]
CUSTOMERS = [
    customer(0),
    customer(1, tags=["gold", "gold", "Gold", "", None]),
    customer(2, None, name="Zed", tags=["lapsed"]),
    customer(2, 1, tags=["gold"]),
    customer(3, tags=["idle"]),
]
SUMMARY = [
    (0, "Buyer 0", 2, 40.0),
    (1, "Buyer 1", 2, 1220.5),
    (2, "Buyer 2", 1, 12.0),
    (99, None, 1, -10.0),
]


@pytest.fixture
def shop(tmp_path):
    return write_source(tmp_path / "source", raw_orders=ORDERS, raw_customers=CUSTOMERS)


def test_run_transforms_is_idempotent_and_builds_expected_tables(
    spark, shop, warehouse
):
    for _ in range(2):
        counts = build.run_transforms(spark, shop, warehouse.location)
    assert dict(counts.collect()) == dict(zip(build.DERIVED_TABLES, [8, 7, 4, 2]))
    assert_same_rows(warehouse.read("customer_order_summary").collect(), SUMMARY)
    assert dict(warehouse.read("tag_revenue").collect()) == {
        "gold": 2453.0,
        "Gold": 1220.5,
    }


@pytest.mark.parametrize("min_orders", [0, 2, 3])
def test_min_orders_only_filters_rows_and_revenue_reconciles(spark, shop, min_orders):
    summary = transforms.customer_order_summary(spark, shop, min_orders=min_orders)
    assert_same_rows(
        summary.collect(), [row for row in SUMMARY if row[2] >= min_orders]
    )
    assert audits.reconcile_revenue(spark, shop, min_orders).first().balanced


def test_min_orders_propagates_to_tag_revenue(spark, shop, warehouse):
    build.run_transforms(spark, shop, warehouse.location)
    transforms.repeat_customer_summary(spark, shop, warehouse.location)
    assert_same_rows(warehouse.read("customer_order_summary").collect(), SUMMARY[:2])
    assert dict(warehouse.read("tag_revenue").collect()) == {
        "gold": 2441.0,
        "Gold": 1220.5,
    }


def test_unassigned_orders_can_be_separated_from_customer_zero(spark, shop, warehouse):
    attributed_rows = [(0, "Buyer 0", 1, 10.0), *SUMMARY[1:]]
    summary = transforms.customer_order_summary(spark, shop, unassigned_id=-1)
    assert_same_rows(summary.collect(), [(-1, None, 1, 30.0), *attributed_rows])
    assert_same_rows(
        transforms.attributed_customer_summary(
            spark, shop, warehouse.location
        ).collect(),
        attributed_rows,
    )
    assert [row.order_id for row in warehouse.read("unassigned_orders").collect()] == [
        5
    ]


def test_reconciliation_detects_join_fanout(spark, shop):
    tables = Shop(spark, shop)
    inflated_summary = revenue.summarize(tables.clean_orders, tables.raw_customers)
    assert not audits.reconcile(tables.clean_orders, inflated_summary).first().balanced


def test_validation_detects_corrupted_stored_table(spark, shop, warehouse):
    build.run_transforms(spark, shop, warehouse.location)
    stored_df = warehouse.read("orders_deduped")
    warehouse.replace(
        "orders_deduped", stored_df.union(stored_df.filter("order_id = 1"))
    )
    audits.validate_warehouse(spark, shop, warehouse.location)
    failed_checks = warehouse.read("validation_report").filter("NOT passed")
    assert dict(failed_checks.select("check_name", "failed_rows").collect()) == {
        "order_id_unique": 2,
        "order_id_present": 1,
        "customer_id_present": 1,
        "customer_known": 1,
    }


def test_failed_strict_cast_check_preserves_existing_table(
    spark, shop, warehouse, tmp_path
):
    report = transforms.strict_cast_check(spark, shop, warehouse.location)
    assert all(row.passed for row in report.collect())
    invalid_source = write_source(
        tmp_path / "spoiled", raw_orders=[order(8), order(9, price="n/a")]
    )
    report = transforms.strict_cast_check(spark, invalid_source, warehouse.location)
    assert tuple(report.filter("NOT passed").first()) == (
        "price",
        2,
        1,
        9,
        "n/a",
        False,
    )
    assert warehouse.read("clean_orders").count() == 7


def test_build_resumes_from_failed_stage(spark, shop, warehouse, monkeypatch):
    def fail_on_write(orders_df, *_):
        return orders_df.selectExpr("int(raise_error('executor lost')) AS customer_id")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(revenue, "summarize", fail_on_write)
        build.build_derived_tables(shop, warehouse)
    completed_tables = ["orders_deduped", "clean_orders"]
    assert warehouse.snapshot().names() == completed_tables
    assert build.build_derived_tables(shop, warehouse, resume=True) == completed_tables
    assert_same_rows(warehouse.read("customer_order_summary").collect(), SUMMARY)


def test_resume_rebuilds_tables_when_input_or_parameters_change(
    spark, shop, warehouse, tmp_path
):
    def count_reused(**options):
        return len(build.build_derived_tables(shop, warehouse, resume=True, **options))

    assert [count_reused(), count_reused(), count_reused(min_orders=2)] == [0, 4, 2]
    transforms.clean_orders(spark, shop, warehouse.location, blank_is_unknown=True)
    assert count_reused(min_orders=2) == 1
    write_source(tmp_path / "source", raw_orders=ORDERS[:3], raw_customers=CUSTOMERS)
    assert count_reused(min_orders=2) == 0


def test_column_pruning_preserves_deduplication_results(spark, awkward):
    tables = Shop(spark, awkward)
    for column in orders.COPY_RANK[1:]:
        expected_df = tables.orders_deduped.select("order_id", column)
        assert_same_rows(
            tables.newest("order_id", column).collect(), expected_df.collect()
        )
    for field in ("name", "signup_date", "address.state", "tags"):
        expected_df = tables.current_customers.select("customer_id", field)
        assert_same_rows(
            tables.current(expected_df.columns[1]).collect(), expected_df.collect()
        )


def test_summary_plan_has_three_shuffles_and_prunes_columns(spark, small, capsys):
    tables = Shop(spark, small)
    revenue.summarize(tables.order_amounts, tables.current("name")).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("Arguments: hashpartitioning") == 3
    assert (
        "ReadSchema: struct<customer_id:bigint,name:string,record_version:bigint>"
        in plan
    )
    assert "status" not in plan and "order_date" not in plan


@pytest.fixture
def built(spark, shop, warehouse):
    """Populate a warehouse with the shop's raw and derived tables and return its location."""
    for name in build.RAW_TABLES:
        warehouse.replace(name, Shop(spark, shop).table(name))
    build.build_derived_tables(warehouse.location, warehouse)
    return warehouse.location


def add_order(spark, warehouse, record):
    with warehouse.transaction() as tx:
        tx.append(
            "raw_orders", spark.createDataFrame([record], tx.read("raw_orders").schema)
        )


def scans_raw_orders(df):
    return any("/raw_orders/" in path for path in df.inputFiles())


def test_reconciliation_checks_stored_tables(spark, built, warehouse):
    build.run_step(spark, built, "customer_order_summary", min_orders=2)
    assert audits.reconcile_revenue(spark, built).collect() == [
        (1262.5, 1220.5, 40.0, 2.0, True)
    ]
    summary = warehouse.read("customer_order_summary")
    warehouse.replace("customer_order_summary", summary.union(summary))
    assert not audits.reconcile_revenue(spark, built, min_orders=2).first().balanced


def test_reports_read_stored_tables_unless_stale(spark, shop, built, warehouse):
    for report in (
        reports.daily_revenue_trend,
        reports.customer_tag_rows,
        audits.status_domain_check,
    ):
        assert not scans_raw_orders(report(spark, f"file://{built}/"))
        assert_same_rows(report(spark, built).collect(), report(spark, shop).collect())
    build.run_step(spark, built, "customer_order_summary", min_orders=2)
    assert Shop(spark, built).customer_totals.count() == 4
    add_order(spark, warehouse, order(8, 3))
    totals = Shop(spark, built).customer_totals
    assert scans_raw_orders(totals) and totals.count() == 5


@pytest.mark.parametrize("source", ["shop", "built"], indirect=True)
def test_order_lookup_filters_by_customer(spark, source):
    result_df = audits.customer_order_lookup(spark, source, 2).select(
        "order_id", "line_total", "copies"
    )
    assert_same_rows(result_df.collect(), [(3, 10.0, 2), (None, 2.0, 2)])
    assert [
        row.order_id for row in audits.customer_order_lookup(spark, source, 0).collect()
    ] == [7]
    assert audits.customer_order_lookup(spark, source, 3).isEmpty()


def test_order_lookup_pushes_down_filter_and_prunes_columns(spark, built, capsys):
    audits.customer_order_lookup(spark, built, 2).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(customer_id,2)" in plan and "updated_at" not in plan


def test_run_step_rebuilds_only_target_table_from_stored_inputs(
    spark, built, warehouse, tmp_path
):
    add_order(spark, warehouse, order(8, 3))
    assert build.run_step(spark, built, "clean_orders").collect() == [
        ("clean_orders", 7, 1262.5)
    ]
    assert build.run_step(spark, built, "orders_deduped").collect() == [
        ("orders_deduped", 9, None)
    ]
    assert warehouse.read("clean_orders").count() == 7
    assert build.run_step(spark, built, "clean_orders").collect() == [
        ("clean_orders", 8, 1272.5)
    ]
    assert not audits.reconcile_revenue(spark, built).first().balanced
    with pytest.raises(FileNotFoundError, match="orders_deduped"):
        build.run_step(spark, str(tmp_path / "nowhere"), "clean_orders")


def test_incremental_update_ingests_files_once_and_matches_rebuild(
    spark, tmp_path, warehouse, monkeypatch
):
    def write_feed_file(name, body):
        (tmp_path / name).write_text(
            f"{HEADER}\n{body}" if name.endswith("csv") else body
        )
        os.utime(tmp_path / name, (10**9 - len(list(tmp_path.iterdir())),) * 2)

    def update():
        report = build.update_warehouse(
            spark, str(tmp_path), warehouse.location, "*.csv", "*.json"
        )
        return {name: tuple(metrics) for name, *metrics in report.collect()}

    write_feed_file(
        "1.csv",
        "1,7,A,1,5,,,2025-03-05 09:00:00\n2,7,A,1,6,,,2025-03-05 09:00:00\n4,7,A,1,1,,,",
    )
    write_feed_file("1.json", json.dumps([customer(7, 1, tags=["new"])], default=str))
    build.rebuild_warehouse(spark, str(tmp_path), warehouse.location, "*.csv", "*.json")

    # A stale order version, a newer version, a new order and a deliberately malformed line.
    write_feed_file(
        "2.csv",
        "1,7,A,1,50,,,\n2,7,A,1,60,,,2025-03-06 09:00:00\n3,7,A,1,100,,,\nbroken",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(revenue, "summarize", lambda *_: 1 / 0)
        update()
    write_feed_file(
        "2.json", json.dumps([customer(7, 2, tags=["gold", "old"])], default=str)
    )
    expected = {
        "raw_orders": (0, 6, None),
        "raw_customers": (1, 2, None),
        "orders_deduped": (None, 4, None),
        "clean_orders": (None, 4, 166.0),
        "customer_order_summary": (None, 1, 166.0),
        "tag_revenue": (None, 2, 332.0),
    }
    assert update() == expected
    folders = warehouse.unused_folders()
    assert update() == expected | {"raw_customers": (0, 2, None)}
    assert warehouse.unused_folders() == folders
    assert warehouse.read(landing.QUARANTINED_LINES).count() == 1


def test_update_rejects_raw_tables_not_ingested_from_files(spark, small, built):
    with pytest.raises(FileExistsError, match="was not landed from files"):
        build.update_warehouse(spark, small, built)
