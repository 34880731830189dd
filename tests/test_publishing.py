"""Test feed publishing and verification. Edge-case strings and unrelated files are synthetic."""

import csv
import json

import pytest

from feedworks.cli import main
from feedworks.plans import landing, publishing
from feedworks.schemas import ORDER
from feedworks.sources.publications import SUPERSEDED, publish
from feedworks.sources.tables import read_table
from feedworks.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import (
    SPECIAL_CHARACTERS,
    customer,
    make_special_character_orders,
    order,
    write_source,
)


def test_published_csv_round_trips_in_spark_and_python(spark, tmp_path):
    rows = make_special_character_orders([*SPECIAL_CHARACTERS, "\n", "\r", "\r\n"])
    source = write_source(tmp_path / "source", raw_orders=rows)
    for _ in range(2):
        published = publishing.publish_orders_csv(
            spark, source, str(tmp_path / "new" / "place")
        )
    assert_matches_sql(published, source, load_statement("publish_orders_csv"))

    csv_rows = []
    for path in (tmp_path / "new" / "place" / "orders").rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ORDER.names
        csv_rows += records
    assert_same_rows(csv_rows, [map(str, row.values()) for row in rows])


def test_published_json_includes_null_fields_and_round_trips(
    spark, awkward, tmp_path, warehouse
):
    publishing.publish_customers_json(spark, awkward, str(tmp_path))
    original = read_table(spark, awkward, "raw_customers")
    for path in (tmp_path / "customers").glob("*.json"):
        lines = path.read_bytes().splitlines()
        assert all(list(json.loads(line)) == original.columns for line in lines)
    landing.load_customers_json(
        spark, str(tmp_path), warehouse.location, "customers", True
    )
    assert_same_rows(warehouse.read("raw_customers").collect(), original.collect())


def test_previous_publication_survives_failure_and_is_archived_on_replace(
    spark, tmp_path, capsys
):
    def read_ids(directory):
        return sorted(row.id for row in spark.read.json(str(directory)).collect())

    output_dir = publish(spark.range(2), str(tmp_path), "ids", "json")
    failing_df = spark.range(3).selectExpr(
        "if(id < 2, id, raise_error('executor lost')) AS id"
    )
    with pytest.raises(Exception, match="executor lost"):
        publish(failing_df, str(tmp_path), "ids", "json")
    assert read_ids(output_dir) == [0, 1]

    publish(spark.range(5, 6), str(tmp_path), "ids", "json")
    assert read_ids(output_dir) == [5]
    assert [read_ids(path) for path in (tmp_path / SUPERSEDED).iterdir()] == [[0, 1]]

    assert main(["unused", "--publications", str(tmp_path)]) == 0
    (staging_dir,), (archived_dir,) = (
        tmp_path.glob("_draft-*"),
        (tmp_path / SUPERSEDED).iterdir(),
    )
    assert capsys.readouterr().out.split() == [str(staging_dir), str(archived_dir)]


@pytest.mark.parametrize("feed", ["orders", "notes.txt", "..", "a/b", ""])
def test_publishing_does_not_overwrite_unrelated_files(spark, small, tmp_path, feed):
    unrelated_files = [tmp_path / "orders" / "notes.txt", tmp_path / "notes.txt"]
    for path in unrelated_files:
        path.parent.mkdir(exist_ok=True)
        path.write_text("keep")
    with pytest.raises((FileExistsError, ValueError)):
        publishing.publish_orders_csv(spark, small, str(tmp_path), feed)
    assert [path.read_text() for path in unrelated_files] == ["keep", "keep"]


@pytest.mark.parametrize("source", ["small", "empty"], indirect=True)
def test_new_publication_passes_verification(spark, source):
    table_names = ("raw_orders", "raw_customers")
    counts = {name: read_table(spark, source, name).count() for name in table_names}
    expected = [(name, count, count, 0, 0, True) for name, count in counts.items()]
    assert_same_rows(
        publishing.verify_published_feeds(spark, source).collect(), expected
    )


def test_verification_counts_stale_rows_and_handles_multiline_values(spark, tmp_path):
    multiline_order = order(2, sku="two\nlines")
    location = str(tmp_path / "published")
    orders = [order(1, hours=0.00001, status=""), multiline_order]
    old_source = write_source(
        tmp_path / "earlier", raw_orders=orders, raw_customers=[customer(1)] * 3
    )
    new_source = write_source(
        tmp_path / "later", raw_orders=orders, raw_customers=[customer(1)]
    )
    publishing.publish_customers_json(spark, old_source, location)
    assert_same_rows(
        publishing.verify_published_feeds(spark, new_source, location).collect(),
        [("raw_orders", 2, 2, 0, 0, True), ("raw_customers", 1, 3, 0, 2, False)],
    )
