"""Builders for small input tables. All names, email addresses and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedworks import schemas

HEADER = ",".join(schemas.ORDER.names)
NOON = datetime(2025, 3, 1, 12)

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in schemas.TABLES.items()} | {
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderstatus": pa.string(),
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
    "customer": pa.schema(
        {
            "c_custkey": pa.int64(),
            "c_name": pa.string(),
            "c_nationkey": pa.int32(),
            "c_mktsegment": pa.string(),
        }
    ),
    "nation": pa.schema({"n_nationkey": pa.int32(), "n_name": pa.string()}),
}

GOOD_PRICES = [
    *(
        "$10.00",
        "10",
        " 10.0 ",
        "1e1",
        "$1,009.99",
        "$ 4.25",
        "-$3",
        "1|2",
        "+.5",
        "7.",
        "0",
    ),
    *("1.005", "-2.675", "8.99", "11.01", "8.98", "1.234,56", "1E-7"),
]
BAD_PRICES = [
    *(
        None,
        "",
        "  ",
        "$",
        "n/a",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "(6.40)",
        "6.40 USD",
        "1e999",
    ),
    *("5\t", "5\n", "1 000", "٣", ".", "1e", "--1"),
]
GOOD_DATES = [
    *(
        "2025-03-05",
        "2025-3-5",
        "5-Mar-2025",
        "05-MAR-2025",
        "3/5/2025",
        " 03/09/2025 ",
    ),
    *(
        "29-feb-2024",
        "2025-03-12",
        "12/31/2024",
        "2025-04-01",
        "1582-10-10",
        "9999-12-31",
    ),
]
BAD_DATES = [
    *(
        None,
        "",
        "tbd",
        "30-Feb-2025",
        "13/02/2025",
        "02/09/23",
        "2025-00-10",
        "5-March-2025",
    ),
    *(
        "5-Anf-2025",
        "05.03.2025",
        "2025-03-05T00:00:00",
        "2025-03-05\n",
        "\t2025-03-05",
    ),
    "0000-01-01",
]
STATUSES = [
    *(
        None,
        "pending",
        " Pending ",
        "PENDING",
        "shipped",
        "Completed",
        "completed",
        "cancelled",
    ),
    *("", "  ", "pending\t", "EXPÉDIÉ", "shiped"),
]
SKUS = [
    None,
    "A-1",
    "A-1",
    "B-2",
    "C-3",
    "a-1",
    " A-1",
    'say "hi", twice',
    "back\\slash",
    "😀",
    "￮",
]
NAMES = [
    *(
        None,
        "",
        "  ",
        "Ann Lee",
        "ann lee ",
        "Ann Le",
        "Anne Lee",
        "Ann Lée",
        "nAn Lee",
        "A",
        "B",
    ),
    *("Жан Ли", "ЖАН ЛИ", "😀 Lee", "￮ Lee", "aaab", "aab", "x" * 150 + "y", "x" * 150),
]
EMAILS = [None, "", "none", "n/a", "desk@shop.example", " DESK@shop.example"]
TAGS = [None, "", " ", "vip", "vip", "VIP", "new", "a|b", "café", "😀", "￮"]
SPECIAL_CHARACTERS = [
    '"',
    '""',
    ",",
    "\\",
    " ",
    "\t",
    "#",
    "'",
    "a",
    "é",
    "😀",
    "\0",
    " ",
]


def write_source(folder, **tables):
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    return write_tables(folder, **dict.fromkeys(SCHEMAS, []) | tables)


def write_tables(folder, **tables):
    """Write or overwrite only the given tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def order(order_id, customer_id=1, hours=0, **overrides):
    """Build an order record, worth $10 by default, updated ``hours`` after `NOON`."""
    defaults = {"sku": "A-1", "quantity": 1, "price": "$10.00", "status": "completed"}
    time_fields = {
        "order_date": "2025-03-01",
        "updated_at": NOON + timedelta(hours=hours),
    }
    return (
        {"order_id": order_id, "customer_id": customer_id}
        | defaults
        | time_fields
        | overrides
    )


def customer(customer_id, record_version=1, **overrides):
    return {
        "customer_id": customer_id,
        "name": f"Buyer {customer_id}",
        "email": f"buyer{customer_id}@shop.example",
        "signup_date": date(2024, 1, 1),
        "record_version": record_version,
        "address": {"city": "Eastby", "state": "QB", "zip": "00501"},
        "tags": [],
    } | overrides


def in_batch(batch_no, *rows):
    batch_metadata = {
        "batch_no": batch_no,
        "received_at": NOON + timedelta(days=7 * batch_no),
    }
    return [batch_metadata | row for row in rows]


def make_deliveries(*bodies):
    return [
        {
            "file_id": file_id,
            "object_key": f"inbox/{file_id}",
            "delivered_at": NOON - timedelta(days=file_id % 3),
            "body": body,
        }
        for file_id, body in enumerate(bodies, start=1)
    ]


def make_special_character_orders(characters):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(characters, k=rng.randrange(5)))

    return [
        order(i, sku=random_text(), price=random_text(), status=random_text())
        for i in range(3000)
    ]


def make_edge_case_tables(seed=1):
    """Generate input tables with many ties, nulls, duplicates, extreme IDs and malformed values."""
    rng = random.Random(seed)
    customer_ids = [None, None, -4, 2**40, *range(40)]
    order_ids = [
        None,
        -(2**40),
        -65,
        -64,
        -1,
        2**40,
        *range(0, 130),
        *range(190, 260, 3),
    ]
    price_pools = [GOOD_PRICES[:4], GOOD_PRICES] * 3 + [BAD_PRICES]
    date_pools = [GOOD_DATES[:5], GOOD_DATES] * 2 + [BAD_DATES]
    # Cover both New York daylight saving transitions and a month boundary.
    base_timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 4, 1),
    ]

    def random_timestamp():
        hours = rng.choice([0, 0, 1, -72, 72])
        microseconds = rng.choice([0, 0, -1])
        offset = timedelta(hours=hours, microseconds=microseconds)
        return rng.choice(base_timestamps) + offset

    def random_orders(count):
        rows = [
            {
                "order_id": rng.choice(order_ids),
                "customer_id": rng.choice([rng.choice(customer_ids[:34]), 7]),
                "sku": rng.choice([rng.choice(SKUS), "A-1"]),
                "quantity": rng.choice([*[1] * 12, 2, 0, -3, None, 2**31]),
                "price": rng.choice(rng.choice(price_pools)),
                "status": rng.choice(STATUSES),
                "order_date": rng.choice(rng.choice(date_pools)),
                "updated_at": rng.choice(
                    [None, *(random_timestamp() for _ in range(9))]
                ),
            }
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    def random_customers(count):
        def random_address():
            zips = [None, "", "00501", " 00501", "9"]
            field_pools = [None, "Eastby", "eastby"], [None, "QB", "XK"], zips
            return dict(zip(schemas.ADDRESS.names, map(rng.choice, field_pools)))

        rows = [
            {
                "customer_id": rng.choice(customer_ids),
                "name": rng.choice(NAMES),
                "email": rng.choice(
                    [*EMAILS, *(f"{n}@shop.example" for n in range(20))]
                ),
                "signup_date": rng.choice(
                    [None, date(2024, 12, 31), date(2025, 3, 31)]
                ),
                "record_version": rng.choice([None, 1, 1, 2, 3, 2**40]),
                "address": rng.choice(
                    [
                        None,
                        random_address(),
                        random_address(),
                        random_address(),
                        random_address(),
                    ]
                ),
                "tags": rng.choice(
                    [None, *(rng.choices(TAGS, k=size) for size in range(6))]
                ),
            }
            for _ in range(count)
        ]
        tied_rows = rng.sample(rows, count // 8)
        retagged_rows = [row | {"tags": rng.choices(TAGS, k=2)} for row in tied_rows]
        return rows + retagged_rows + rng.sample(rows, count // 8)

    def assign_batches(rows, batch_numbers):
        return [
            row
            | {"batch_no": rng.choice(batch_numbers), "received_at": random_timestamp()}
            for row in rows
        ]

    raw_orders = random_orders(330)
    raw_customers = random_customers(70)
    return {
        "raw_orders": raw_orders,
        "raw_customers": raw_customers,
        "order_batches": assign_batches(
            random_orders(150) + rng.sample(raw_orders, 30), [1, 2, 10]
        ),
        "customer_batches": assign_batches(
            random_customers(40) + rng.sample(raw_customers, 5), [2, 4]
        ),
        "order_files": make_deliveries(*make_edge_case_csv_bodies()),
        "customer_files": make_deliveries(
            *make_edge_case_json_bodies(random_customers(20))
        ),
        "sku_prices": [
            {"sku": sku, "product_line": product_line, "list_price": 10.0}
            for sku, product_line in {
                "A-1": "pots",
                "B-2": "pots",
                "C-3": "tarps",
                "D-4": "pegs",
            }.items()
        ],
    }


def make_edge_case_csv_bodies():
    valid_line = "1,7,A-1,2,$10.00,Pending,2025-03-05,2025-03-09 02:30:00"
    lines = [
        valid_line,
        valid_line,
        "",
        '"2","","say ""hi"", twice","+3","$1,009.99"," ok ","3/5/2025","2025-03-05 00:00:00"',
        "-3,,back\\,007,  4.25 ,a\rb,,",
        '9223372036854775807,1,"""",1,1,😀,x,',
        ",,,,,,,",
        HEADER,
        " ",
        "4,1,A-1,1,$1,009.99,pending,2025-03-05,2025-03-05 00:00:00",
        "4,1,A-1",
        '4,1,A"1,1,1,pending,,',
        '4,1,"A-1,1,1,pending,,',
        '4,1,"A"1,1,1,pending,,',
        '4,1, "A",1,1,pending,,',
        "9223372036854775808,1,A-1,1,1,pending,,",
        "4, 1,A-1,1,1,pending,,",
        "4,1,A-1,2.0,1,pending,,never",
        "4,1,A-1,1,1,pending,,2025-02-30 00:00:00",
        "4,1,A-1,1,1,pending,,2025-03-05 24:00:00",
        "4,1,A-1,1,1,pending,,2025-03-05T00:00:00",
        "4,1,A-1,1,1,pending,,2025-03-05",
    ]
    return [
        "\n".join([HEADER, *lines]) + "\n",
        "\r\n".join([HEADER, *lines]),
        *[f"{HEADER}\n{valid_line}\n"] * 3,
        "",
        "",
        HEADER,
        f"\n{HEADER}\n{valid_line}",
        f"{HEADER},channel\n{valid_line},web\n",
        'a,"b",,c,d\n1,1.5,2025-03-05,2025-03-05,\n99999999999999999999,2,2025-03-06,1,""\n',
    ]


def make_edge_case_json_bodies(records):
    wrong_types = [
        {
            "customer_id": "5",
            "name": 12,
            "email": True,
            "signup_date": "2024-02-31",
            "tags": "vip",
        },
        {
            "customer_id": 2**63,
            "name": 1.5,
            "record_version": 1.0,
            "address": "Eastby",
            "tags": {},
        },
        {"customer_id": -(2**63), "name": ["x"], "signup_date": "2024-2-3"},
        {"address": {"zip": 501}, "extra": {"a": [1]}},
        {"customer_id": 7, "address": [], "tags": [1, None, 2.5, ["x"], "vip"]},
        {"signup_date": 20240203, "address": {}, "tags": '["vip"]'},
        {},
    ]
    valid_json = json.dumps(records, indent=2, default=str)
    return [
        valid_json,
        valid_json,
        json.dumps(records, ensure_ascii=False, default=str),
        json.dumps(wrong_types),
        valid_json[: len(valid_json) // 2],
        *(
            "",
            "[]",
            " [ ]\n",
            "null",
            "[1]",
            "[{}, null]",
            "[[{}]]",
            '{"customer_id": 1}',
        ),
        *(
            "[{}] trailing",
            "[{}][{}]",
            "[{'customer_id': 1}]",
            "[{}],[{}]",
            '[{}]],"x":[[{}]',
        ),
    ]
