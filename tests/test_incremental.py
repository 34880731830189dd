"""Stopping, resuming and extending the jobs that apply batches."""

from dataclasses import replace

import pytest

from feedworks import Shop, Warehouse
from feedworks.model import accounts
from feedworks.plans import build, history, incremental
from feedworks.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import (
    make_edge_case_tables,
    customer,
    in_batch,
    order,
    write_source,
    write_tables,
)

JOBS = [
    incremental.append_order_batches,
    incremental.merge_order_batches,
    incremental.merge_customer_batches,
    incremental.refresh_customer_summary,
    incremental.refresh_tag_revenue,
]


@pytest.mark.parametrize("job", JOBS)
def test_a_job_stopped_inside_a_batch_resumes_and_applies_nothing_twice(
    spark, awkward, warehouse, monkeypatch, job
):
    commit = Warehouse.commit

    def stops_after_writing_batch_two(store, tx):
        if 2 in tx.progress["batches"]:
            raise InterruptedError
        commit(store, tx)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "commit", stops_after_writing_batch_two)
        job(spark, awkward, warehouse.location)
    assert 2 not in warehouse.progress(job.__name__)["batches"]
    assert all(warehouse.read(name).count() for name in warehouse.snapshot().names())

    for _ in range(2):
        result = job(spark, awkward, warehouse.location)
        assert_matches_sql(result, awkward, load_statement(job.__name__))


@pytest.mark.parametrize(
    "job, table, batches_per_read",
    [
        (incremental.merge_order_batches, "latest_orders", 1),
        (incremental.merge_order_batches, "latest_orders", 12),
        (incremental.refresh_customer_summary, "customer_order_summary", 12),
        (incremental.refresh_tag_revenue, incremental.TAG_REVENUE_VERSIONS, 2),
    ],
)
def test_each_commit_shows_exactly_the_batches_applied_so_far(
    spark, awkward, warehouse, tmp_path, monkeypatch, job, table, batches_per_read
):
    commit, seen = Warehouse.commit, []

    def watched(store, tx):
        commit(store, tx)
        seen.append((list(tx.progress["batches"]), store.read(table)))

    monkeypatch.setattr(Warehouse, "commit", watched)
    job(spark, awkward, warehouse.location, batches_per_read)
    numbers = sorted(seen[-1][0])
    assert [applied for applied, _ in seen] == [
        numbers[:n] for n in range(len(numbers) + 1)
    ]
    for applied, stored in seen:
        so_far = {
            name: [row for row in rows if row.get("batch_no") in [None, *applied]]
            for name, rows in make_edge_case_tables().items()
        }
        source = write_source(tmp_path / str(len(applied)), **so_far)
        assert_matches_sql(stored, source, load_statement(job.__name__))


def test_revenue_follows_the_winning_copy_as_batches_arrive(spark, warehouse, tmp_path):
    steps = [
        ([order(2, 1, hours=1, price="1e18")], [(1, "Buyer 1", 2, 1e18)]),
        ([order(2, 2, hours=2)], [(1, "Buyer 1", 1, 12.5), (2, None, 1, 10.0)]),
        (
            [order(2, 1, hours=1), order(1, 1, hours=3, price=None)],
            [(2, None, 1, 10.0)],
        ),
    ]
    stored = {
        "raw_orders": [order(1, 1, price="12.50")],
        "raw_customers": [customer(1)],
    }
    write_source(tmp_path / "source", **stored)
    batches = []
    for batch_no, (copies, expected) in enumerate(steps):
        batches += in_batch(batch_no, *copies)
        source = write_tables(tmp_path / "source", order_batches=batches)
        summary = incremental.refresh_customer_summary(
            spark, source, warehouse.location
        )
        assert_same_rows(summary.collect(), expected)


def test_huge_amounts_that_cancel_leave_a_tag_its_small_ones(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_orders=[order(1, 1), order(2, 1, price="1e18"), order(3, 3, price="0")],
        raw_customers=[
            customer(1, tags=["a"]),
            customer(2, tags=["a"]),
            customer(3, tags=["b"]),
        ],
        order_batches=in_batch(1, order(4, 2, price="-1e18")),
    )
    editions = incremental.refresh_tag_revenue(spark, source)
    assert_same_rows(editions.collect(), [(1, "a", 10.0), (1, "b", 0.0)])


def test_bucketing_and_folding_change_no_edition(
    spark, awkward, warehouse, monkeypatch
):
    for name in ("COUNTED_COPIES", "SUMMARY", "TAG_REVENUE"):
        eager = replace(getattr(accounts, name), max_layers=3, bucket_from_bytes=0)
        monkeypatch.setattr(accounts, name, eager)
    editions = incremental.refresh_tag_revenue(spark, awkward, warehouse.location, 2)
    assert warehouse.snapshot().is_bucketed(accounts.SUMMARY.name)
    assert_matches_sql(editions, awkward, load_statement("refresh_tag_revenue"))


def test_a_batch_writes_only_the_rows_that_it_changes(spark, warehouse, tmp_path):
    copies = in_batch(1, order(1, hours=1), order(2, hours=-1), order(3), order(500))
    stored = [order(number) for number in range(100)]
    source = write_source(tmp_path / "source", raw_orders=stored, order_batches=copies)
    assert (
        incremental.merge_order_batches(spark, source, warehouse.location).count()
        == 101
    )
    *_, newest = warehouse.snapshot().folders("latest_orders").values()
    assert sorted(row.order_id for row in spark.read.parquet(newest).collect()) == [
        1,
        500,
    ]


def test_a_refresh_starts_over_when_a_rebuild_has_replaced_its_summary(
    spark, warehouse, tmp_path
):
    source = write_source(
        tmp_path / "source", raw_orders=[order(1)], order_batches=in_batch(1, order(2))
    )
    incremental.refresh_customer_summary(spark, source, warehouse.location)
    build.run_transforms(spark, source, warehouse.location)
    summary = incremental.refresh_customer_summary(spark, source, warehouse.location)
    assert_same_rows(summary.collect(), [(1, None, 2, 20.0)])


def test_restating_replaces_only_the_folders_of_changed_months(
    spark, warehouse, tmp_path
):
    first_batch = in_batch(
        1,
        order(1, hours=1, order_date="01-Jan-2025", price="10", status="COMPLETED"),
        order(2, hours=1, order_date="2025-03-02"),
    )
    source = write_source(
        tmp_path / "source",
        raw_orders=[order(month, order_date=f"2025-{month}-1") for month in (1, 2, 3)],
        order_batches=first_batch,
    )
    report = history.restate_order_months(spark, source, warehouse.location)
    assert_same_rows(
        report.collect(),
        [
            ("2025-01", 1, 1, 10.0, False),
            ("2025-02", 1, 0, 0.0, True),
            ("2025-03", 1, 2, 20.0, True),
        ],
    )
    assert list(warehouse.snapshot().folders(history.MONTHLY_ORDERS)) == [
        "2025-01",
        "2025-03",
    ]
    assert [folder[-7:] for folder in warehouse.unused_folders()] == [
        "2025-02",
        "2025-03",
    ]

    folders = warehouse.snapshot().folders(history.MONTHLY_ORDERS)
    again = history.restate_order_months(spark, source, warehouse.location)
    assert_same_rows(
        again.collect(),
        [("2025-01", 1, 1, 10.0, False), ("2025-03", 2, 2, 20.0, False)],
    )
    assert warehouse.snapshot().folders(history.MONTHLY_ORDERS) == folders

    stale = order(2, hours=0.5, order_date="2025-01-05")
    raised = order(3, hours=1, price="11")
    write_tables(
        tmp_path / "source", order_batches=first_batch + in_batch(2, stale, raised)
    )
    later = history.restate_order_months(spark, source, warehouse.location)
    assert_same_rows(
        later.collect(), [("2025-01", 1, 1, 10.0, False), ("2025-03", 2, 2, 21.0, True)]
    )
    assert (
        warehouse.snapshot().folders(history.MONTHLY_ORDERS)["2025-01"]
        == folders["2025-01"]
    )


def test_stored_changes_turn_the_old_clean_orders_into_the_new(
    spark, awkward, warehouse
):
    history.clean_order_changes(spark, awkward, warehouse.location)
    old = Shop(spark, awkward).clean_orders
    changes = warehouse.read("clean_order_changes")
    kept = old.join(changes, old.order_id.eqNullSafe(changes.order_id), "left_anti")
    new = kept.unionByName(changes.filter("change <> 'delete'").select("new.*"))
    assert_matches_sql(new, awkward, load_statement("final_clean_orders"))


@pytest.mark.parametrize("late", ["order_batches", "customer_batches"])
@pytest.mark.parametrize(
    "job, expected",
    [
        (incremental.refresh_customer_summary, [(1, "Renamed", 3, 30.0)]),
        (incremental.refresh_tag_revenue, [(1, "b", 20.0), (2, "b", 30.0)]),
    ],
)
def test_the_halves_of_a_batch_may_arrive_apart(
    spark, warehouse, tmp_path, job, expected, late
):
    tables = {
        "raw_orders": [order(1)],
        "raw_customers": [customer(1, tags=["a"])],
        "order_batches": in_batch(1, order(2)) + in_batch(2, order(3)),
        "customer_batches": in_batch(1, customer(1, 2, name="Renamed", tags=["b"])),
    }
    source = write_source(tmp_path / "source", **tables | {late: []})
    job(spark, source, warehouse.location)
    base, *_ = warehouse.snapshot().folders(accounts.SUMMARY.name)
    write_tables(tmp_path / "source", **{late: tables[late]})
    assert_same_rows(job(spark, source, warehouse.location).collect(), expected)
    is_overtaken = (job, late) == (incremental.refresh_tag_revenue, "customer_batches")
    assert (base in warehouse.snapshot().folders(accounts.SUMMARY.name)) != is_overtaken


def test_a_changed_starting_table_or_batch_is_noticed(spark, warehouse, tmp_path):
    def merged(**tables):
        source = write_tables(tmp_path / "source", **tables)
        rows = incremental.merge_order_batches(spark, source, warehouse.location)
        return dict(rows.select("order_id", "from_batch").collect())

    assert merged(raw_orders=[order(1)], order_batches=in_batch(7, order(2))) == {
        1: None,
        2: 7,
    }
    assert merged(raw_orders=[order(2), order(3)]) == {2: None, 3: None}
    assert merged(order_batches=in_batch(7, order(2), order(6))) == {
        2: None,
        3: None,
        6: 7,
    }
    assert merged(order_batches=in_batch(7, order(2), order(4))) == {
        2: None,
        3: None,
        4: 7,
    }
    folders = warehouse.snapshot().folders(incremental.LATEST_ORDERS.name)
    assert merged(order_batches=in_batch(7, order(4), order(2))) == {
        2: None,
        3: None,
        4: 7,
    }
    assert warehouse.snapshot().folders(incremental.LATEST_ORDERS.name) == folders
    assert merged(order_batches=in_batch(8, order(5))) == {2: None, 3: None, 4: 7, 5: 8}
    with pytest.raises(FileNotFoundError, match="needs batch 7 again"):
        merged(raw_orders=[order(1)])


def test_batches_are_appended_once_to_the_table_that_they_start_from(
    spark, warehouse, tmp_path
):
    source = write_tables(
        tmp_path / "warehouse",
        raw_orders=[order(1)],
        order_batches=in_batch(1, order(2)),
    )
    for _ in range(2):
        assert incremental.append_order_batches(spark, source, source).collect() == [
            (1, 1, 1, 2)
        ]
