import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedworks import Warehouse
from feedworks.operators.ranges import covering_ranges
from feedworks.session import default_settings, run_concurrently
from feedworks.sources.files import FileSystem
from feedworks.sources.scratch import materialize, scratch_folder, scratch_scope
from feedworks.sources.tables import read_table
from feedworks.sources.upserts import KeyedTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replacing_table_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", original_df.filter("id > 0"))
    assert ids(Warehouse(spark, warehouse.location).read("numbers")) == [1, 2]
    assert ids(original_df) == [0, 1, 2]


def test_aborted_transaction_commits_nothing(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), warehouse.transaction("job") as tx:
        tx.replace("numbers", spark.range(5))
        tx.replace("others", spark.range(5))
        tx.progress["step"] = 1
        raise InterruptedError
    assert ids(warehouse.read("numbers")) == [0]
    assert warehouse.snapshot().names() == ["numbers"]
    assert warehouse.progress("job") == {}


def test_job_progress_resets_when_another_writer_replaces_its_table(spark, warehouse):
    with warehouse.transaction("job") as tx:
        tx.append("numbers", spark.range(2))
        tx.progress["step"] = 1
    warehouse.replace("unrelated", spark.range(1))
    assert warehouse.progress("job") == {"step": 1}
    warehouse.replace("numbers", spark.range(1))
    assert warehouse.progress("job") == {}


def test_routing_appends_to_multiple_tables_and_preserves_empty_table_schema(
    spark, warehouse
):
    df = spark.range(4).withColumn("note", F.lit("kept"))
    columns = {"low": ["id"], "high": ["id", "note"], "neither": ["note"]}
    for _ in range(2):
        with warehouse.transaction() as tx:
            tx.route(df, F.when(F.col("id") < 1, "low").otherwise("high"), columns)
    assert ids(warehouse.read("low")) == [0, 0]
    assert ids(warehouse.read("high").filter("note = 'kept'")) == [1, 1, 2, 2, 3, 3]
    assert warehouse.read("neither").dtypes == [("note", "string")]
    assert warehouse.unused_folders() == []


def test_unused_folders_match_replaced_folders(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    replaced_folders = list(warehouse.snapshot().folders("numbers").values())
    warehouse.replace("numbers", spark.range(2))
    assert warehouse.unused_folders() == replaced_folders


@pytest.mark.parametrize(
    "base_rows, bucket_from", [(10, 2**30), (20_000, 2**30), (20_000, 0)]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, warehouse, base_rows, bucket_from
):
    table = KeyedTable("pairs", "id", max_layers=3, bucket_from_bytes=bucket_from)
    rng = random.Random(0)
    expected = {key: key for key in range(base_rows)}
    with warehouse.transaction() as tx:
        table.upsert(tx, spark.range(base_rows).withColumn("value", F.col("id")))
    for _ in range(6):
        changes = {
            rng.choice([None, *range(5, 14)]): rng.randrange(-4, 9) for _ in range(6)
        }
        changes_df = spark.createDataFrame(
            list(changes.items()), "id bigint, value bigint"
        )
        with warehouse.transaction() as tx:
            table.upsert(tx, changes_df, deleted=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        actual = warehouse.read("pairs").collect()
        assert len(actual) == len(expected) and dict(actual) == expected
        assert len(tx.folders("pairs")) <= 3


@pytest.mark.parametrize("remembers", [False, True])
def test_deleted_row_lookup_requires_retained_tombstones(spark, warehouse, remembers):
    table = KeyedTable("pairs", "id", max_layers=2, remembers_deleted=remembers)
    for key in range(4):
        with warehouse.transaction() as tx:
            table.upsert(
                tx,
                spark.range(key, key + 1).withColumn("value", F.lit(7)),
                deleted=True,
            )
    assert warehouse.read("pairs").isEmpty()
    actual = table.revise(
        tx, spark.range(5), F.max(F.lit(1)), F.col("value"), lambda _, new: new
    )
    actual = actual.select("id", "before")
    assert dict(actual.collect()) == dict.fromkeys(
        range(4), 7 if remembers else None
    ) | {4: None}


def test_upserts_and_reads_do_not_shuffle_bucketed_base(spark, warehouse, capsys):
    table = KeyedTable("pairs", "id", bucket_from_bytes=0)
    ordering = F.struct("value")
    existing = [(None, 5), *((key, 5) for key in range(100))]
    updates = [(None, 6), (1, 4), (2, 6), (100, 1)]
    for batch in (existing, updates):
        batch = spark.createDataFrame(batch, "id bigint, value bigint")
        with warehouse.transaction() as tx:
            table.keep_newest(tx, batch, ordering)
    assert dict(warehouse.read("pairs").collect()) == dict(existing) | {
        None: 6,
        2: 6,
        100: 1,
    }
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = table.revise(tx, batch, F.max("value"), F.col("value"), F.coalesce)
        for result in (merged, warehouse.read("pairs")):
            result.explain()
            base_plan = re.search(
                r"SortMergeJoin.*?FileScan[^\n]*", capsys.readouterr().out, re.S
            )[0]
            assert "Bucketed: true" in base_plan and "Exchange" not in base_plan


def test_small_file_compaction_preserves_all_rows(spark, warehouse):
    with warehouse.transaction() as tx:
        for _ in range(3):
            tx.append("numbers", spark.range(2))
        tx.merge_small_parts("numbers")
    assert len(warehouse.snapshot().folders("numbers")) == 1
    assert ids(warehouse.read("numbers")) == [0, 0, 0, 1, 1, 1]


def test_sql_binds_parameters_without_string_interpolation(spark, warehouse):
    warehouse.replace(
        "numbers", spark.range(5).withColumn("text", F.col("id").cast("string"))
    )
    assert ids(warehouse.sql("SELECT id FROM numbers WHERE id >= :least", least=3)) == [
        3,
        4,
    ]
    assert warehouse.sql(
        "SELECT id FROM numbers WHERE text = :text", text="' OR ''='"
    ).isEmpty()


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="no table name"):
        warehouse.replace("../outside", spark.range(1))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders.parquet"):
        read_table(spark, str(tmp_path), "raw_orders")


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(2)).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.parent.exists()
    assert ids(outer_df) == [0, 1]


def test_concurrent_steps_share_scratch_scope_and_propagate_errors(spark):
    with scratch_scope(spark):
        df, number = run_concurrently(
            spark, lambda: materialize(spark.range(2)), lambda: 7
        )
        assert (ids(df), number) == ([0, 1], 7)
    assert not Path(urlparse(df.inputFiles()[0]).path).exists()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cluster_requires_shared_checkpoint_dir(tmp_path):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert Path(scratch_folder(session)).parent == tmp_path


def test_latest_commit_lookup_lists_files_only_for_invalid_hint(
    spark, warehouse, monkeypatch
):
    for step in range(3):
        with warehouse.transaction("job") as tx:
            tx.progress["step"] = step
    for hint, allow_listing in {"3": False, "1": False, "": True, "9": True}.items():
        FileSystem(spark, tx.location).write_text(
            f"{tx.location}/_commits/latest", hint, True
        )
        with monkeypatch.context() as patch:
            if not allow_listing:
                patch.delattr(FileSystem, "last_name")
            assert warehouse.progress("job") == {"step": 2}


def test_covering_ranges_include_all_non_null_keys(spark):
    keys = [None, -(2**63), -1, 0, 2**63 - 1, *(3**power for power in range(39))]
    df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    assert df.filter(covering_ranges(df, "id")).count() == len(keys) - 1
    assert df.filter(covering_ranges(df.filter("id IN (9, 81)"), "id")).count() == 2
    assert df.filter(covering_ranges(df.limit(0), "id")).isEmpty()


@pytest.mark.parametrize("bucket_from", [2**30, 0])
def test_small_update_prunes_large_table_scan(spark, warehouse, bucket_from):
    table = KeyedTable("pairs", "id", bucket_from_bytes=bucket_from, prune_from_bytes=0)
    with warehouse.transaction() as tx:
        unsorted_df = spark.range(0, 2**21, 1, 4).selectExpr(
            f"id * 7919 % {2**21} AS id", "1L AS value"
        )
        table.upsert(tx, unsorted_df)
        table.compact(tx)
    updates = spark.createDataFrame(
        [(5, 2), (2**21 - 1, 2), (2**21, 2)], "id bigint, value bigint"
    )
    merged = table.revise(
        tx, updates, F.max("value"), F.col("value"), lambda _, new: new
    )
    assert sorted(merged.collect()) == [(5, 1, 2), (2**21 - 1, 1, 2), (2**21, None, 2)]
    assert 0 < scanned_rows(merged._jdf.queryExecution().executedPlan()) < 2**21 / 5


def scanned_rows(plan):
    """Return the total number of rows output by the Parquet scans in an executed plan."""
    name = plan.nodeName()
    if name.startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return scanned_rows(
            plan.plan() if name.endswith("QueryStage") else plan.executedPlan()
        )
    return sum(
        scanned_rows(plan.children().apply(i)) for i in range(plan.children().size())
    )
