"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta

import pytest

from feedworks.plans import audits, hygiene, identity, profiles, resends
from tests.compare import assert_same_rows
from tests.feeds import NOON, customer, in_batch, order, write_source


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        assert_same_rows(
            job(spark, write_source(tmp_path, **tables)).collect(), expected
        )

    return assert_job_output


def at(city, zip_code):
    return {"city": city, "state": "QB", "zip": zip_code}


def test_recoverable_orders(check):
    orders = [
        *(
            order(1, price="4"),
            order(1, 2, hours=1, quantity=3),
            order(1, hours=2, price="n/a"),
        ),
        *(order(2, price=None), order(2, hours=1)),
        *(order(3, price=None), order(3, hours=1, quantity=None)),
    ]
    expected = [(1, 2, "completed", 30.0, NOON + timedelta(hours=1), "bad_price")]
    check(resends.recoverable_orders, expected, raw_orders=orders)


def test_reassigned_orders(check):
    customer_ids_by_order = {
        1: [1, 2],
        2: [None, 1],
        3: [1, None],
        4: [1, 2, 1],
        None: [1, 2],
    }
    orders = [
        order(order_id, customer_id, hour)
        for order_id, customer_ids in customer_ids_by_order.items()
        for hour, customer_id in enumerate(customer_ids)
    ]
    orders += [order(5, 1), order(5, 2, hours=1, price=None)]
    expected = [
        (1, 1, 2, "moved", 10.0),
        (2, None, 1, "claimed", 10.0),
        (3, 1, None, "orphaned", 10.0),
        (5, 1, 2, "moved", None),
    ]
    check(resends.reassigned_orders, expected, raw_orders=orders)


def test_resend_delay_profile(check):
    hours_by_order = {
        1: [0],
        2: [5, 5],
        3: [0, 1],
        4: [0, 24],
        5: [0, 2, 24.5],
        6: [-100, 100],
    }
    orders = [
        order(order_id, hours=hour)
        for order_id, hours in hours_by_order.items()
        for hour in hours
    ]
    check(
        resends.resend_delay_profile,
        [(1, 2, 0.5), (2, 1, 0.75), (9, 1, 1.0)],
        raw_orders=orders,
    )


def test_tag_spelling_variants(check):
    tag_lists = [["vip"], ["vip", "new"], ["vip"], ["VIP", "VIP"], ["VIP"], [" vip"]]
    customers = [
        customer(customer_id, 2, tags=tags)
        for customer_id, tags in enumerate(tag_lists, 1)
    ]
    check(
        hygiene.tag_spelling_variants,
        [("VIP", "vip", 2, 20.0), (" vip", "vip", 1, 0.0)],
        raw_customers=[*customers, customer(1, 1, tags=["NEW"])],
        raw_orders=[order(1, 1), order(2, 4), order(3, 4)],
    )


def test_infer_missing_cities(check):
    addresses = [
        at("Eastby", "1"),
        at(" Eastby", "1"),
        at("Eastby", "1"),
        at("Westby", "1"),
    ]
    addresses += [at(None, " 1"), at(" ", "1"), at(None, "2"), at(None, None)]
    customers = [
        customer(customer_id, address=address)
        for customer_id, address in enumerate(addresses)
    ]
    expected = [(4, "1", "Eastby", 3, 0.75), (5, "1", "Eastby", 3, 0.75)]
    check(hygiene.infer_missing_cities, expected, raw_customers=customers)


def test_merged_customer_records(check):
    def make_customer(signup_year, customer_id, name, email, address):
        return customer(
            customer_id,
            name=name,
            email=email,
            address=address,
            signup_date=date(signup_year, 1, 1),
        )

    customers = [
        make_customer(2022, 3, "A. Lee", "ann@shop.example", at("Eastby", "1")),
        make_customer(2023, 1, "ann lee", "ANN@shop.example", at(None, "2")),
        make_customer(2024, 2, "Ann Lee", "none", at(None, "2")),
        make_customer(2025, 4, "Ann Lee", "none", at("Westby", "3")),
    ]
    expected = [
        (1, 3, "Ann Lee", "ANN@shop.example", date(2022, 1, 1), "Eastby", "QB", "1"),
        (4, 1, "Ann Lee", None, date(2025, 1, 1), "Westby", "QB", "3"),
    ]
    check(identity.merged_customer_records, expected, raw_customers=customers)


def test_order_batch_drift(check):
    baseline_orders = [
        order(1),
        order(2),
        order(3, status="Pending"),
        order(4, price="$1,000.00"),
    ]
    batch_orders = [
        order(5, status="pending", price="7,50"),
        order(6, status="PENDING "),
    ]
    expected = [
        (1, "status", 0.75, "pending", False),
        (1, "price_form", 0.5, "9", False),
        (1, "quantity", 0.0, "1", True),
        (1, "date_form", 0.0, "9-9-9", True),
    ]
    check(
        profiles.order_batch_drift,
        expected,
        raw_orders=baseline_orders,
        order_batches=in_batch(1, *batch_orders),
    )


TABLES_WITH_DUPLICATES = {
    "raw_orders": [
        *[order(1)] * 2,
        order(1, hours=1),
        order(2),
        *[order(None, updated_at=None)] * 4,
    ],
    "raw_customers": [customer(1), customer(1, 2), customer(2), customer(None)],
    "order_batches": in_batch(1, order(1)),
}


def test_feed_key_profile(check):
    expected = [
        ("raw_orders", 8, 4, 2, 1, 3),
        ("raw_customers", 4, 1, 2, 1, 2),
        ("order_batches", 1, 0, 1, 0, 1),
        ("customer_batches", 0, 0, 0, 0, 0),
    ]
    check(profiles.feed_key_profile, expected, **TABLES_WITH_DUPLICATES)


def test_duplicate_keys(check):
    expected = [
        ("raw_orders", 1, 3, 2),
        ("raw_orders", None, 4, 0),
        ("raw_customers", 1, 2, 2),
    ]
    check(profiles.duplicate_keys, expected, **TABLES_WITH_DUPLICATES)


def test_status_domain_check(check):
    statuses = ["pending", "pending", " PENDING", None, "shiped"]
    orders = [
        order(order_id, status=status) for order_id, status in enumerate(statuses)
    ]
    orders += [
        order(0, hours=-1, status="superseded"),
        order(9, status="unusable", price=None),
    ]
    expected = [
        ("pending", 3, 2, True),
        ("unknown", 1, 1, True),
        ("shiped", 1, 1, False),
    ]
    check(audits.status_domain_check, expected, raw_orders=orders)


def test_unparsed_value_counts(check):
    orders = [
        *(order(1), order(1, hours=-1, price="superseded")),
        *(order(2, order_date=None), order(3, order_date="30-Feb-2025")),
        *(
            order(4, price="n/a", order_date="tbd"),
            order(5, quantity=2**31, price=None),
        ),
    ]
    expected = [
        ("quantity", 0, 4, 1, 0),
        ("price", 1, 3, 1, 0),
        ("order_date", 1, 2, 2, 2),
    ]
    check(audits.unparsed_value_counts, expected, raw_orders=orders)
