"""Single entry point for reading a source's raw feeds and derived tables."""

from __future__ import annotations

from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import evaluate_once
from feedworks.model import customers, orders, revenue, steps
from feedworks.operators.joins import broadcast_if_small, salted_join
from feedworks.operators.skew import detect_skewed_keys
from feedworks.sources.tables import fingerprint, read_table
from feedworks.sources.warehouse import Warehouse


class Shop:
    """Lazy DataFrames over the tables at ``source``. No data is cached or persisted.

    If the source is a built warehouse, its derived tables are read as long as they are up to date.
    Otherwise they are computed from the raw feeds.

    Catalyst cannot prune the tie-breaker columns of a deduplication, so a job that needs only
    some columns should pass them to `newest`, `clean` or `current`.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._fingerprint = cache(partial(fingerprint, spark, source))

    def is_built(self, name: str) -> bool:
        """Return whether a derived table is stored, up to date and built with default settings."""
        lineage = steps.read_lineage(Warehouse(self.spark, self.source), name)
        upstream = steps.INPUTS[name][0]
        if not lineage or (upstream in steps.INPUTS and not self.is_built(upstream)):
            return False
        return lineage == steps.note(name, self._fingerprint, min_orders=1)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.table("raw_orders")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def orders_deduped(self) -> DataFrame:
        if self.is_built("orders_deduped"):
            return self.table("orders_deduped")
        return orders.deduplicate(self.raw_orders)

    @cached_property
    def clean_orders(self) -> DataFrame:
        if self.is_built("clean_orders"):
            return self.table("clean_orders")
        return orders.clean(self.orders_deduped)

    @cached_property
    def current_customers(self) -> DataFrame:
        return customers.current_records(self.raw_customers)

    def newest(self, *columns: str) -> DataFrame:
        """Return the given raw columns of each order's latest copy."""
        if "updated_at" not in columns and self.is_built("orders_deduped"):
            return self.orders_deduped.select(*columns)
        return orders.deduplicate_orders(self.raw_orders, columns).select(*columns)

    def clean(self, *columns: str) -> DataFrame:
        """Return the given columns of the clean orders."""
        if self.is_built("orders_deduped"):
            return self.clean_orders.select(*columns)
        latest_df = orders.deduplicate_orders(
            self.raw_orders, [*columns, "quantity", "price"]
        )
        return orders.clean(latest_df).select(*columns)

    def current(self, *fields: str) -> DataFrame:
        """Return customer_id and the given fields of each customer's current record."""
        return customers.current_fields(self.raw_customers, *fields)

    @cached_property
    def dated_orders(self) -> DataFrame:
        """The clean orders that have an order date."""
        df = self.clean_orders.withColumn(
            "order_date", evaluate_once(F.col("order_date"))
        )
        return df.filter(F.col("order_date").isNotNull())

    @cached_property
    def order_amounts(self) -> DataFrame:
        """The clean orders, with only the columns required for a customer summary."""
        return self.clean("order_id", "customer_id", "line_total")

    @cached_property
    def exact_amounts(self) -> DataFrame:
        """`order_amounts` as decimals, exact to the cent."""
        return revenue.exact_amounts(
            self.newest("order_id", "customer_id", "quantity", "price")
        )

    @cached_property
    def customer_totals(self) -> DataFrame:
        """The customer summary without the name column."""
        if self.is_built("customer_order_summary"):
            return self.table("customer_order_summary").drop("name")
        return revenue.customer_totals(self.order_amounts)

    @cached_property
    def exact_totals(self) -> DataFrame:
        """`customer_totals` as decimals, exact to the cent."""
        return revenue.customer_totals(self.exact_amounts)

    def join_prices(self, orders_df: DataFrame, how: str = "left") -> DataFrame:
        """Add product_line and list_price by joining to ``sku_prices`` on an exact sku match."""
        return orders_df.join(broadcast_if_small(self.table("sku_prices")), "sku", how)

    def join_customers(
        self,
        orders_df: DataFrame,
        customers_df: DataFrame,
        how: str = "left",
        booked: bool = False,
    ) -> DataFrame:
        """Join orders to a table with one row per customer, salting skewed customer ids.

        Skew is detected from a sample of stored rows, which avoids deduplicating. With ``booked``,
        null customer ids in the orders are first replaced with `revenue.UNASSIGNED_ID`.
        """
        stored_df = (
            self.clean_orders if self.is_built("clean_orders") else self.raw_orders
        )
        if booked:
            stored_df = stored_df.select(revenue.account_id())
            orders_df = orders_df.withColumn("customer_id", revenue.account_id())
        return salted_join(
            orders_df,
            customers_df,
            detect_skewed_keys(stored_df, ["customer_id"]),
            "order_id",
            how,
        )
