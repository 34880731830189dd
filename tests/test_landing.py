"""Tests for loading plain files. The malformed files are synthetic test data."""

import csv
import gzip
import io
import json
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest

from feedworks.plans import landing
from feedworks.session import default_settings
from feedworks.sources import deliveries, json_files
from feedworks.sources.tables import read_table
from feedworks.statements import load_statement
from tests import feeds
from tests.compare import assert_matches_sql, assert_same_rows, run_statement


def write_files(folder, suffix, bodies):
    for index, body in enumerate(bodies):
        path = folder / f"day {index % 2}" / f"{index}{suffix}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())


def test_plain_csv_load_matches_archived_load(spark, awkward, tmp_path):
    write_files(tmp_path / "orders", ".csv", feeds.make_edge_case_csv_bodies())
    loaded_df = landing.load_orders_csv(spark, str(tmp_path), orders_feed="orders")
    assert_matches_sql(loaded_df, awkward, load_statement("load_orders_csv"))


def test_plain_json_load_matches_archived_load(spark, awkward, tmp_path, warehouse):
    bodies = [
        row.body for row in read_table(spark, awkward, "customer_files").collect()
    ]
    write_files(tmp_path / "customers", ".json", bodies)
    feed = "customers/*/*.json"
    loaded_df = landing.load_customers_json(
        spark, str(tmp_path), warehouse.location, feed
    )
    assert_matches_sql(loaded_df, awkward, load_statement("load_customers_json"))
    quarantined = {
        row.body for row in warehouse.read(landing.QUARANTINED_FILES).collect()
    }
    assert {"[{}] trailing", "[1]"} <= quarantined and "[]" not in quarantined


def test_plain_file_manifest_matches_archived_manifest(spark, tmp_path):
    large_csv = "\n".join([feeds.HEADER, *(f"{n},1,A-1,1,$1,ok,," for n in range(900))])
    bodies = {
        "orders": [
            *feeds.make_edge_case_csv_bodies(),
            "a\r\nb\n",
            "a\nb\r\n",
            large_csv,
            large_csv,
        ],
        "customers": feeds.make_edge_case_json_bodies([feeds.customer(1)]),
    }
    for feed, feed_bodies in bodies.items():
        write_files(tmp_path / feed, ".txt", feed_bodies)
    archived = feeds.write_source(
        tmp_path / "archived",
        order_files=feeds.make_deliveries(*bodies["orders"]),
        customer_files=feeds.make_deliveries(*bodies["customers"]),
    )

    def group_by_content(manifest, start_index):
        groups = defaultdict(list)
        for row in manifest:
            file_index = int(Path(row["object_key"]).stem) - start_index
            metadata = [
                row[name] for name in ("feed", "size_bytes", "readable", "loaded_rows")
            ]
            groups[row["feed"], row["first_file_id"]].append((file_index, *metadata))
        return sorted(map(sorted, groups.values()))

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = landing.feed_object_manifest(
            spark, str(tmp_path), None, *bodies
        ).collect()
    assert group_by_content(actual, 0) == group_by_content(
        run_statement(archived, "feed_object_manifest"), 1
    )


def test_splitting_large_json_into_records_matches_whole_file_load(
    spark, tmp_path, warehouse, monkeypatch
):
    edge_case_fields = {
        "name": 'a"},{"b\\',
        "email": "],[",
        "extra": [{"a": 1}, {"b": [{}, {}]}],
    }
    records = [
        feeds.customer(customer_id, **edge_case_fields) for customer_id in range(600)
    ]
    array = json.dumps(records, indent=2, default=str)
    obj = json.dumps(records[0], default=str)
    valid = [
        array,
        array.replace("\n", "\r\n"),
        f"[ {obj}\n, {obj}\n]",
        f"[{obj},\n{obj}, {obj}]",
    ]
    malformed = [
        array[:-2],
        f"[{obj},\n]",
        f"[,\n{obj}]",
        f"[{obj}\n{obj}]",
        f"[{obj},\n1,\n{obj}]",
    ]
    edge_case_bodies = [
        body for body in feeds.make_edge_case_json_bodies(records[:3]) if body
    ]
    bodies = [*valid, *malformed, f"[{obj}],\n[{obj}]", *edge_case_bodies]
    archived = feeds.write_source(
        tmp_path / "archived", customer_files=feeds.make_deliveries(*bodies)
    )
    landing.load_customers_json(spark, archived, warehouse.location)
    quarantined_count = warehouse.read(landing.QUARANTINED_FILES).count()

    write_files(tmp_path / "customers", ".json", bodies)
    monkeypatch.setattr(json_files, "LONG_FILE_BYTES", 3)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        loaded_df = landing.load_customers_json(
            spark, str(tmp_path), warehouse.location, "customers"
        )
    assert_matches_sql(loaded_df, archived, load_statement("load_customers_json"))
    assert (
        warehouse.read(landing.QUARANTINED_FILES).count()
        == quarantined_count
        > len(malformed)
    )


def json_values(body):
    """Yield (field path, JSON type) for each field and its direct children in a valid body."""
    type_names = {
        int: "integer",
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
    }
    type_names |= {dict: "object", type(None): "null"}
    try:
        records = json.loads(body)
    except ValueError:
        return
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return
    for field, value in (item for record in records for item in record.items()):
        yield field, type_names[type(value)]
        if isinstance(value, dict):
            yield from (
                (f"{field}.{key}", type_names[type(child)])
                for key, child in value.items()
            )
        elif isinstance(value, list):
            yield from ((f"{field}[]", type_names[type(child)]) for child in value)


@pytest.mark.parametrize("source", ["small", "awkward", "empty"], indirect=True)
def test_json_field_type_counts_match_python_reference(spark, source):
    file_ids = defaultdict(list)
    for row in read_table(spark, source, "customer_files").collect():
        for field_type in json_values(row.body):
            file_ids[field_type].append(row.file_id)
    expected = [
        (*field_type, len(ids), len(set(ids)), min(ids))
        for field_type, ids in file_ids.items()
    ]
    actual = landing.infer_json_field_types(spark, source).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    declared = {
        ("address.zip", "string"),
        ("tags[]", "null"),
        ("customer_id", "integer"),
    }
    undeclared = {("address.zip", "integer"), ("tags", "string"), ("extra", "object")}
    for row in actual:
        assert row[:2] not in (undeclared if row.declared else declared)


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_header_and_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, warehouse, monkeypatch, join
):
    monkeypatch.setattr(deliveries, "broadcast_if_small", lambda df: df.hint(join))
    lines = [f"{n},1,A-1,1,$1,ok,," if n % 97 else "cut short" for n in range(2, 3000)]
    (tmp_path / "good.csv").write_bytes("\r\n".join([feeds.HEADER, *lines]).encode())
    (tmp_path / "other.csv").write_text("\n".join(["id,name", *lines]))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        quarantined_df = landing.quarantine_csv_lines(
            spark, str(tmp_path), warehouse.location, "*.csv"
        )
    expected = [(1, "header"), *((n, "shape") for n in range(97, 3000, 97))]
    assert_same_rows(quarantined_df.select("line_no", "reason").collect(), expected)
    assert warehouse.read("raw_orders").count() == len(lines) - lines.count("cut short")


def test_loads_compressed_files_with_byte_order_mark(spark, tmp_path):
    bodies = {
        "o.csv.gz": f"{feeds.HEADER}\n1,2,A,1,1,,,",
        "c.json.gz": '[{"customer_id": 2}, {}]',
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(gzip.compress(body.encode("utf-8-sig")))
    report_df = landing.land_raw_feeds(spark, str(tmp_path), None, *bodies)
    assert_same_rows(
        report_df.collect(), [("raw_orders", 1, 1, 1), ("raw_customers", 1, 2, 1)]
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_python_csv_writer_output_round_trips(spark, tmp_path, quoting):
    rows = feeds.make_special_character_orders(
        [*feeds.SPECIAL_CHARACTERS, "\n", "\r\n"]
    )
    buffer = io.StringIO()
    rows.append(feeds.order(-1, sku='"a,' * 50_000))
    csv.writer(buffer, quoting=quoting).writerows(row.values() for row in rows)
    files = feeds.make_deliveries(f"{feeds.HEADER}\n{buffer.getvalue()}")
    loaded_df = landing.load_orders_csv(
        spark, feeds.write_source(tmp_path, order_files=files)
    )
    expected = [
        [None if value == "" else value for value in row.values()] for row in rows
    ]
    assert_same_rows(loaded_df.collect(), expected)


def test_missing_feed_fails_before_any_write(spark, small, warehouse):
    with pytest.raises(
        FileNotFoundError, match="source feed not found: .*nowhere.json"
    ):
        landing.land_raw_feeds(
            spark, small, warehouse.location, customers_feed="nowhere.json"
        )
    assert not Path(warehouse.location).exists()


def read_in_turn(body):
    """Return the SKU of each valid CSV record and the number and text of each rejected line."""
    text_field = r'("(?:[^"]|"")*"|[^",\r\n]*)'
    record_pattern = re.compile(
        rf'\d*,\d*,{text_field},\d*,{text_field},{text_field},{text_field},(?:"")?(?:\r?\n|\Z)'
    )
    loaded = []
    rejected = []
    offset = body.index("\n") + 1
    while offset < len(body):
        line_no = body.count("\n", 0, offset) + 1
        match = record_pattern.match(body, offset)
        end = match.end() if match else body.index("\n", offset) + 1
        if match:
            sku = (
                match[1][1:-1].replace('""', '"')
                if match[1].startswith('"')
                else match[1]
            )
            loaded.append((sku or None,))
        elif body[offset:end].strip("\r\n"):
            rejected.append((line_no, body[offset:end].rstrip("\r\n")))
        offset = end
    return loaded, rejected


@pytest.mark.parametrize("feed", ["order_files.parquet", "orders"])
def test_multiline_csv_rejects_only_first_line_of_malformed_record(
    spark, tmp_path, warehouse, feed
):
    complete = "1,2,A,3,,,,"
    open_quote = '1,2,"a ""b""'
    close_quote = 'c",3,,,,'
    fragments = [
        complete,
        open_quote,
        close_quote,
        "",
        "text",
        'c",x,,,,',
        ',,",3,"",",",',
        ',,",3,,,",",',
        '"',
    ]
    ambiguous_quote = ',,",3,",",",",",",'
    rng = random.Random(0)
    bodies = [
        "".join(line + rng.choice(["\n", "\r\n"]) for line in [feeds.HEADER, *lines])
        for lines in [
            rng.choices([*fragments, ',,",3,,,,'], k=2500),
            [
                open_quote,
                *[',,",3,,,,'] * 5,
                close_quote,
                ambiguous_quote,
                open_quote,
                complete,
            ],
        ]
    ]
    feeds.write_source(tmp_path, order_files=feeds.make_deliveries(*bodies))
    write_files(tmp_path / "orders", ".csv", bodies)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        quarantined_df = landing.quarantine_csv_lines(
            spark, str(tmp_path), warehouse.location, feed
        )
    expected_skus, expected_rejects = (
        sum(rows, []) for rows in zip(*map(read_in_turn, bodies))
    )
    assert sum("\n" in (sku or "") for (sku,) in expected_skus) > 100
    assert_same_rows(
        warehouse.read("raw_orders").select("sku").collect(), expected_skus
    )
    assert_same_rows(
        quarantined_df.select("line_no", "line").collect(), expected_rejects
    )


def test_empty_plain_files_are_quarantined(spark, tmp_path, warehouse):
    for name, content in {
        "1.csv": b"",
        "2.csv.gz": gzip.compress(b""),
        "1.json": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    report_df = landing.land_raw_feeds(
        spark, str(tmp_path), warehouse.location, "*.csv*", "*.json"
    )
    assert_same_rows(
        report_df.collect(), [("raw_orders", 2, 0, 0), ("raw_customers", 1, 0, 0)]
    )
    quarantined_df = warehouse.read(landing.QUARANTINED_LINES).select(
        "line_no", "reason", "line"
    )
    assert quarantined_df.collect() == [(1, "header", "")] * 2
    assert warehouse.read(landing.QUARANTINED_FILES).count() == 1


def test_plain_file_is_not_materialized_before_parsing(spark, tmp_path, monkeypatch):
    materialized = []
    materialize = deliveries.materialize
    monkeypatch.setattr(
        deliveries,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    (tmp_path / "long.csv").write_text(
        "\n".join([feeds.HEADER, *["1,1,A-1,1,$1,ok,,"] * 2000])
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            landing.load_orders_csv(spark, str(tmp_path), None, "long.csv").count()
            == 2000
        )
    assert [df.count() for df in materialized] == [1, 5]


@pytest.mark.parametrize(
    "feed, long_from", [("customer_files.parquet", 0), ("plain", 2**28), ("plain", 3)]
)
def test_json_parsing_matches_python_parser(
    spark, tmp_path, monkeypatch, feed, long_from
):
    digits = "1234567890" * 4
    bodies = [
        '[{"customer_id":1}],"x":1',
        '[{"customer_id":3}],"complete":true} junk',
        '[{"customer_id":2}],"array":[{"customer_id":22}]',
        '[{"customer_id":4,"address":{"zip":"1","zip":"2"}},{"customer_id":44}]',
        f'[{{"customer_id":5,"email":"\\"{digits}\\"","x":[-0.{digits},1e5],"name":-{digits} }}]',
        f'[{{"customer_id":6,"name":"x",{digits}:1}}]',
        f'[{{"customer_id":7,"name":0{digits}}}]',
        json.dumps(
            [{"customer_id": 8, "name": "long " * 100_000}, {"customer_id": 9}],
            indent=1,
        ),
    ]
    expected_rows, expected_manifest = [], []
    for body in bodies:
        try:
            records = json.loads(body, parse_int=str)
        except ValueError:
            records = []
        expected_manifest.append((bool(records), len(records)))
        for record in records:
            zip_code = record.get("address", {}).get("zip")
            expected_rows.append(
                (
                    int(record["customer_id"]),
                    record.get("name"),
                    record.get("email"),
                    zip_code,
                )
            )

    source = feeds.write_source(tmp_path, customer_files=feeds.make_deliveries(*bodies))
    write_files(tmp_path / "plain", ".json", bodies)
    monkeypatch.setattr(json_files, "LONG_FILE_BYTES", long_from)
    loaded_df = landing.load_customers_json(spark, source, customers_feed=feed)
    assert_same_rows(
        loaded_df.select("customer_id", "name", "email", "zip").collect(), expected_rows
    )
    manifest_df = landing.feed_object_manifest(spark, source, customers_feed=feed)
    assert_same_rows(
        manifest_df.select("readable", "loaded_rows").collect(), expected_manifest
    )


def test_oversized_record_raises_error_with_file_name(spark, tmp_path, monkeypatch):
    (tmp_path / "huge.json").write_text(json.dumps([{"name": "x" * 200}]))
    monkeypatch.setattr(json_files, "LONG_FILE_BYTES", 3)
    monkeypatch.setattr(json_files, "_LARGEST_VALUE_BYTES", 100)
    with pytest.raises(Exception, match="longer than Spark can hold: .*huge.json"):
        landing.load_customers_json(spark, str(tmp_path), customers_feed="huge.json")
