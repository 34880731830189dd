"""Test that each job expressible in SQL matches that SQL, including on edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import feedworks
from feedworks.cli import discover_jobs
from feedworks.operators import skew
from feedworks.sources.scratch import scratch_scope
from feedworks.statements import load_statement
from tests.compare import assert_matches_sql

JOBS = discover_jobs()
SQL_STATEMENT_NAMES = {
    path.stem for path in Path(feedworks.__file__).parent.glob("*/sql/*.sql")
}
STATEMENTS = {name: name for name in sorted(SQL_STATEMENT_NAMES & JOBS.keys())} | {
    "stream_customer_summary": "customer_order_summary",
    "stream_tag_revenue": "tag_revenue",
}
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Jobs that handle skewed keys separately, and settings that trigger skew handling on a few rows.
SKEW_AWARE_JOBS = [
    *("orders_with_customers", "unattributed_orders", "suspected_double_orders"),
    *("order_status_transitions", "customer_version_history", "stream_enrich_orders"),
    *(
        "customer_identity_clusters",
        "merged_customer_records",
        "near_duplicate_customers",
    ),
    *("feed_object_manifest", "revenue_by_location", "tag_spelling_variants"),
    "infer_missing_cities",
]
SETTINGS = {
    "usual": {},
    "split": {
        skew.SAMPLE_FRACTION: "1",
        skew.MIN_SKEWED_ROWS: "2",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}
CASES = [
    *(
        (dataset, "usual", name)
        for dataset in ("small", "awkward", "empty")
        for name in STATEMENTS
    ),
    *(("awkward", "split", name) for name in SKEW_AWARE_JOBS),
]


def compare_with_statement(spark, source, settings, name):
    for key, value in SETTINGS[settings].items():
        spark.conf.set(key, value)
    with scratch_scope(spark):
        result = JOBS[name](spark, source)
        assert_matches_sql(result, source, load_statement(STATEMENTS[name]))
        plan = spark.sql("EXPLAIN SELECT * FROM {result}", result=result).first().plan
        assert "Physical Plan" in plan
        assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run selected cases concurrently, since single-threaded planning dominates on tiny tables."""
    cases = [
        tuple(item.callspec.params[param] for param in ("tables", "settings", "name"))
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (dataset, *args): pool.submit(
            compare_with_statement,
            spark.newSession(),
            request.getfixturevalue(dataset),
            *args
        )
        for dataset, *args in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, settings, name", CASES)
def test_job_matches_reference_sql(comparisons, tables, settings, name):
    comparisons[tables, settings, name].result()
