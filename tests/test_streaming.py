"""Test crash recovery, restarts and live ingestion. Final results are checked in test_statements."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedworks.plans import build, landing
from feedworks.session import default_settings
from feedworks.statements import load_statement
from feedworks.streaming import backfills, orders
from feedworks.streaming.inbox import INCREMENT_BYTES, read_inbox
from feedworks.streaming.live import follow
from feedworks.streaming.sink import WarehouseSink, abandoned_folders
from tests import feeds
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import customer, in_batch, order


class Inbox:
    def __init__(self, spark, folder: Path, warehouse):
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse

    def deliver(self, table, rows):
        table_dir = self.folder / table
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(rows, feeds.SCHEMAS[table]), staging_path)
        staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def start(self, query, **options):
        return follow(
            self.spark, query, str(self.folder), self.warehouse.location, **options
        )

    def catch_up(self, query, **options):
        self.start(query, **options).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path, warehouse):
    return Inbox(spark, tmp_path / "inbox", warehouse)


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "job, stated",
    [
        (backfills.stream_drop_replays, "stream_drop_replays"),
        (backfills.stream_latest_orders, "stream_latest_orders"),
        (backfills.stream_late_order_rows, "stream_late_order_rows"),
        (backfills.stream_tag_revenue, "tag_revenue"),
    ],
)
def test_writes_exactly_once_despite_crash_before_or_after_commit(
    spark, awkward, monkeypatch, job, stated, committed
):
    write = WarehouseSink.write
    start = WarehouseSink.start
    crashes = []

    def crash():
        crashes.append(True)
        raise InterruptedError("power cut")

    def write_with_crash(sink, apply, df, batch_id):
        if batch_id != 1 or crashes:
            return write(sink, apply, df, batch_id)
        write(
            sink,
            apply if committed else lambda *args: (apply(*args), crash()),
            df,
            batch_id,
        )
        crash()

    def start_with_retry(*args):
        query = start(*args)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return start(*args)
        return query

    monkeypatch.setattr(WarehouseSink, "write", write_with_crash)
    monkeypatch.setattr(WarehouseSink, "start", start_with_retry)
    assert_matches_sql(job(spark, awkward), awkward, load_statement(stated))
    assert len(crashes) == 1


def test_incoming_csv_files_are_ingested_once(inbox, warehouse):
    input_dir = inbox.folder / "order_files"
    input_dir.mkdir(parents=True)
    for i in (1, 2):
        # The last line is a synthetic, deliberately malformed record.
        (input_dir / f"{i}.csv").write_text(f"{feeds.HEADER}\n{i},1,A,1,1,,,\nbroken\n")
        (input_dir / f"empty {i}.csv").touch()
        inbox.catch_up("land_order_files")
    inbox.catch_up("land_order_files")
    ingested = warehouse.read("raw_orders").select("order_id", "line_no")
    assert_same_rows(ingested.collect(), [(1, 2), (2, 2)])
    quarantined = warehouse.read(landing.QUARANTINED_LINES).select("line_no", "reason")
    assert_same_rows(quarantined.collect(), [(1, "header"), (3, "shape")] * 2)


def test_stream_periodically_compacts_small_files(spark, inbox, warehouse):
    sink = WarehouseSink(warehouse, "drop_replays", tidy_every=2)
    for batch_no in range(3):
        inbox.deliver("order_batches", in_batch(batch_no, order(0), order(batch_no)))
        stream_df = read_inbox(spark, str(inbox.folder), "order_batches")
        orders.drop_replays(stream_df, sink).awaitTermination()
    assert len(warehouse.snapshot().folders(orders.DISTINCT_COPIES)) == 2
    stored = warehouse.read(orders.DISTINCT_COPIES)
    assert sorted(row.order_id for row in stored.collect()) == [0, 1, 2]


def test_running_query_reports_and_clears_stalled_orders(inbox, warehouse):
    steps = [
        ([order(2, hours=72)], {}),
        ([order(3, hours=73)], {1: 73}),
        ([order(1, hours=-5), order(4, hours=100)], {1: 100}),
        ([order(1, hours=1)], {}),
    ]
    inbox.deliver("order_batches", in_batch(1, order(1, status=" Pending ")))
    query = inbox.start("stalled_orders", interval="100 milliseconds")
    try:
        for records, expected in steps:
            inbox.deliver("order_batches", in_batch(1, *records))
            for _ in range(2):
                query.processAllAvailable()
            stalled = warehouse.read(orders.STALLED_ORDERS).select(
                "order_id", "idle_hours"
            )
            assert dict(stalled.collect()) == expected
    finally:
        query.stop()


def test_enrichment_ignores_customer_records_from_later_batches(
    inbox, warehouse, empty
):
    inbox.deliver(
        "customer_batches", in_batch(2, customer(1, 1)) + in_batch(4, customer(1, 2))
    )
    for batch_no in (1, 2, 3, 4):
        inbox.deliver("order_batches", in_batch(batch_no, order(batch_no)))
        inbox.catch_up("enrich_orders", source=empty)
    versions = warehouse.read(orders.ENRICHED_COPIES).select(
        "order_id", "record_version"
    )
    assert dict(versions.collect()) == {1: None, 2: 1, 3: 1, 4: 2}


def test_query_fails_when_target_table_is_replaced(spark, inbox, warehouse):
    inbox.deliver("order_batches", in_batch(1, order(1)))
    query = inbox.start("drop_replays", interval="100 milliseconds")
    query.processAllAvailable()
    warehouse.replace(orders.DISTINCT_COPIES, spark.range(1))
    inbox.deliver("order_batches", in_batch(2, order(2)))
    with pytest.raises(StreamingQueryException, match="no longer match the checkpoint"):
        query.awaitTermination(60)
    with pytest.raises(FileExistsError, match="distinct_order_copies from another job"):
        inbox.catch_up("drop_replays")


def test_overwriting_batch_built_tables_requires_restart(
    spark, inbox, warehouse, tmp_path
):
    csv_text = "\n".join([feeds.HEADER, *(f"{i},1,A,1,10,,," for i in range(100))])
    source = feeds.write_source(
        tmp_path / "source", order_files=feeds.make_deliveries(csv_text)
    )
    initial_counts = build.rebuild_warehouse(
        spark, source, warehouse.location
    ).collect()
    (inbox.folder / "order_files").mkdir(parents=True)
    inbox.deliver("order_batches", in_batch(1, order(100)))
    for query in ("land_order_files", "customer_summary"):
        with pytest.raises(FileExistsError, match="from another job"):
            inbox.catch_up(query)
    assert build.row_counts(warehouse, dict(initial_counts)).collect() == initial_counts
    inbox.catch_up("customer_summary", restart=True)
    assert warehouse.read("customer_order_summary").collect() == [(1, None, 1, 10.0)]


@pytest.mark.parametrize(
    "query, table",
    [("land_order_files", "raw_orders"), ("late_order_rows", orders.ON_TIME_COPIES)],
)
def test_file_with_old_modification_time_is_ingested_once(
    inbox, warehouse, query, table
):
    (inbox.folder / "order_files").mkdir(parents=True)
    for i in (1, 2):
        (inbox.folder / "order_files" / f"{i}.csv").write_text(
            f"{feeds.HEADER}\n{i},,,,,,,"
        )
        inbox.deliver("order_batches", in_batch(1, order(i)))
        for path in inbox.folder.glob("*/2.*"):
            os.utime(path, (time.time() - 30 * 86400,) * 2)
        inbox.catch_up(query)
    inbox.catch_up(query)
    assert sorted(row.order_id for row in warehouse.read(table).collect()) == [1, 2]


def test_incoming_file_is_read_in_splits(spark, inbox, warehouse):
    (inbox.folder / "order_files").mkdir(parents=True)
    lines = (f'{i},1,"two\nlines",1,1,,,' for i in range(2, 2002, 2))
    (inbox.folder / "order_files" / "long.csv").write_text(
        "\n".join([feeds.HEADER, *lines])
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        inbox.catch_up("land_order_files")
    ingested = warehouse.read("raw_orders").select("order_id", "line_no", "sku")
    assert sorted(ingested.collect()) == [
        (i, i, "two\nlines") for i in range(2, 2002, 2)
    ]


def test_backlog_is_processed_in_multiple_micro_batches(spark, inbox, warehouse):
    for batch_no, hours in [(1, 0), (2, 500), (2, 1), (3, 2)]:
        inbox.deliver("order_batches", in_batch(batch_no, order(hours, hours=hours)))
    for path in inbox.folder.glob("*/*.parquet"):
        os.utime(path, (10**9 + int(path.stem),) * 2)
    with default_settings(spark, {INCREMENT_BYTES: "1"}):
        inbox.catch_up("late_order_rows")
    assert warehouse.progress("stream late_order_rows")["increment"] == 3
    for table, ids in {
        orders.ON_TIME_COPIES: [0, 1, 500],
        orders.LATE_COPIES: [2],
    }.items():
        assert sorted(row.order_id for row in warehouse.read(table).collect()) == ids


def test_interrupted_backfill_resumes_and_continues_as_live_stream(
    spark, inbox, warehouse, tmp_path, monkeypatch
):
    source = feeds.write_source(
        tmp_path / "source", raw_orders=[order(n) for n in range(30)]
    )
    inbox.deliver("order_batches", in_batch(1, order(0, hours=1), order(30)))
    write, attempted_batches = WarehouseSink.write, []

    def write_with_crash(sink, apply, df, batch_id):
        attempted_batches.append(batch_id)
        if attempted_batches == [0, 1]:
            raise InterruptedError("power cut")
        write(sink, apply, df, batch_id)

    monkeypatch.setattr(WarehouseSink, "write", write_with_crash)
    with pytest.raises(StreamingQueryException):
        backfills.stream_latest_orders(spark, source, warehouse.location)
    with pytest.raises(FileExistsError, match="unfinished backfill"):
        inbox.catch_up("latest_orders")
    for _ in range(2):
        assert (
            backfills.stream_latest_orders(spark, source, warehouse.location).count()
            == 30
        )
    assert attempted_batches == [0, 1, 1, 2]
    held_dir, inbox_dir = map(Path, abandoned_folders(warehouse))
    assert (held_dir.name, inbox_dir.name) == ("held", "inbox")

    backfills.stream_latest_orders(
        spark, source, warehouse.location, increments=1, restart=True
    )
    assert abandoned_folders(warehouse) == [str(held_dir.parent)]
    inbox.catch_up("latest_orders")
    record_counts = warehouse.read(orders.LATEST_COPIES.name).select(
        "order_id", "copies"
    )
    assert dict(record_counts.collect()) == dict.fromkeys(range(31), 1) | {0: 2}
