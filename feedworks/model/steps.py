"""The four build steps, and the lineage used to detect stale tables.

Each step commits its table together with its lineage: the input fingerprints and threshold used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedworks.model import customers, orders, revenue
from feedworks.sources.warehouse import Warehouse

# The input tables of each derived table, in build order.
INPUTS = {
    "orders_deduped": ("raw_orders",),
    "clean_orders": ("orders_deduped",),
    "customer_order_summary": ("clean_orders", "raw_customers"),
    "tag_revenue": ("customer_order_summary", "raw_customers"),
}


def derive_table(name: str, inputs: Sequence[DataFrame], min_orders: int) -> DataFrame:
    """Compute a derived table from the DataFrames of its `INPUTS`."""
    transforms = {
        "orders_deduped": orders.deduplicate,
        "clean_orders": orders.clean,
        "customer_order_summary": lambda clean_df, customers_df: revenue.summarize(
            clean_df, customers.current_fields(customers_df, "name"), min_orders
        ),
        "tag_revenue": lambda summary_df, customers_df: revenue.tag_totals(
            summary_df, customers.current_fields(customers_df, "tags")
        ),
    }
    return transforms[name](*inputs)


def note(name: str, fingerprint: Callable[[str], str], min_orders: int) -> dict:
    """Return the lineage a table would have if it were built from the current inputs."""
    params = {"min_orders": min_orders} if name == "customer_order_summary" else {}
    return {"built_from": [fingerprint(table) for table in INPUTS[name]]} | params


def read_lineage(warehouse: Warehouse, name: str) -> dict:
    """Return a table's stored lineage, which is empty unless a build step was its last writer."""
    return warehouse.progress(f"build {name}")


def write_table(warehouse: Warehouse, name: str, df: DataFrame, lineage: dict) -> None:
    with warehouse.transaction(f"build {name}", restart=True) as tx:
        tx.replace(name, df)
        tx.progress = lineage
