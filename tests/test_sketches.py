"""Test approximate aggregation jobs against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from feedworks.plans.profiles import approx_distinct_keys
from feedworks.plans.reports import approx_order_value_quantiles
from tests.compare import run_statement

pytestmark = pytest.mark.parametrize(
    "source", ["medium", "awkward", "empty"], indirect=True
)


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    rows_by_period = defaultdict(list, all=[])
    for row in run_statement(source, "parsed_copies"):
        for period in (
            "all",
            f"{row['updated_at']:%Y-%m}" if row["updated_at"] else "none",
        ):
            rows_by_period[period].append(row)
    actual = approx_distinct_keys(spark, source).collect()
    assert sorted(row.period for row in actual) == sorted(rows_by_period)
    for period, row_count, *estimates in actual:
        keys = ("order_id", "customer_id")
        exact_counts = [
            len({row[key] for row in rows_by_period[period]} - {None}) for key in keys
        ]
        assert row_count == len(rows_by_period[period])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source):
    totals_by_status = defaultdict(list)
    for row in run_statement(source, "clean_orders"):
        totals_by_status[row["status"]].append(row["line_total"])
    actual = approx_order_value_quantiles(spark, source).collect()
    assert sorted(row.status for row in actual) == sorted(totals_by_status)
    for status, row_count, min_value, *quantiles, max_value in actual:
        values = sorted(totals_by_status[status])
        assert (row_count, min_value, max_value) == (len(values), values[0], values[-1])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * row_count + 1
            assert (
                value in values
                and min_rank - tolerance <= q * row_count <= max_rank + tolerance
            )
