"""Tests for the CLI, run in the shared test SparkSession."""

import json
import re
from pathlib import Path

import pytest

from feedworks import cli
from feedworks.cli import discover_jobs, main
from feedworks.streaming.live import QUERIES
from tests.feeds import HEADER, customer, order, write_source


def test_every_job_is_a_documented_command(capsys):
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_readme_job_list_matches_discovered_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    section = readme.partition("\n## Jobs\n")[2].partition("\n## ")[0]
    assert sorted(re.findall(r"^\| `(\w+)` ", section, re.MULTILINE)) == sorted(
        discover_jobs()
    )


def test_every_streaming_job_has_a_live_query():
    streaming_jobs = {name for name in discover_jobs() if name.startswith("stream_")}
    assert streaming_jobs == {f"stream_{name}" for name in QUERIES}


def test_builds_and_queries_warehouse_from_feed_files(
    spark, tmp_path, warehouse, capsys
):
    lines = [
        HEADER,
        "1,7,A-1,2,$5.00,pending,05-Mar-2025,2025-03-05 09:00:00",
        '1,7,A-1,2,"$1,005.00", Shipped ,05-Mar-2025,2025-03-06 09:00:00',
        "2,,A-1,1,3.50,,03/06/2025,2025-03-06 10:00:00",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    records = [customer(7, 1, tags=["new"]), customer(7, 2, tags=["gold"])]
    (tmp_path / "customers.json").write_text(json.dumps(records, indent=2, default=str))
    warehouse_args = ["--warehouse", warehouse.location]
    feed_args = ["--orders-feed", "orders.csv", "--customers-feed", "customers.json"]

    assert main(["tables", *warehouse_args]) == 2
    assert (
        main(
            [
                "rebuild_warehouse",
                "--source",
                tmp_path.as_uri(),
                *feed_args,
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "customer_order_summary" in capsys.readouterr().out
    assert main(["tables", *warehouse_args]) == 0
    assert re.search(r"orders_deduped\| +2\|", capsys.readouterr().out)
    query = "SELECT tag, revenue FROM tag_revenue WHERE tag = :tag"
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "--output",
                output_path,
                "sql",
                query,
                "--bind",
                "tag=gold",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert dict(spark.read.parquet(output_path).collect()) == {"gold": 2010.0}
    assert main(["reconcile_revenue", "--source", warehouse.location]) == 0


@pytest.mark.parametrize("price, code", [("1.50", 0), ("n/a", 1)])
def test_exit_code_reflects_check_result(tmp_path, warehouse, price, code):
    source = write_source(tmp_path / "source", raw_orders=[order(1, price=price)])
    arguments = [
        "strict_cast_check",
        "--source",
        source,
        "--warehouse",
        warehouse.location,
    ]
    assert main(arguments) == code


def test_missing_feed_reports_error_without_traceback(tmp_path, warehouse, capsys):
    arguments = [
        "rebuild_warehouse",
        "--source",
        str(tmp_path),
        "--warehouse",
        warehouse.location,
    ]
    assert main(arguments) == 2
    assert "source feed not found" in capsys.readouterr().err


def test_s3_endpoint_and_conf_options_are_passed_to_session(
    spark, warehouse, monkeypatch
):
    captured_settings = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda settings: captured_settings.update(settings) or spark,
    )
    options = [
        "--s3-endpoint",
        "http://store.example:9000",
        "--conf",
        "spark.app.name=a=b",
    ]
    assert main([*options, "unused", "--warehouse", warehouse.location]) == 0
    assert captured_settings == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.app.name": "a=b",
    }
