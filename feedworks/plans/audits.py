"""Audit the cleaning and join steps for data loss, duplication and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import explode_rows, evaluate_once, total
from feedworks.model import customers, orders, revenue, steps
from feedworks.model.shop import Shop
from feedworks.operators.joins import prefilter_by_keys, union_all
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.plans.build import build_derived_tables
from feedworks.sources.scratch import materialize
from feedworks.sources.tables import has_table
from feedworks.sources.warehouse import Snapshot, Warehouse


def status_domain_check(spark: SparkSession, source: str) -> DataFrame:
    """Report each cleaned status, its number of raw spellings and whether it is allowed.

    Cleaning only normalizes case and whitespace, so typos and new statuses show up here.
    """
    latest_df = Shop(spark, source).newest("quantity", "price", "status")
    valid_df = latest_df.withColumn("usable", evaluate_once(orders.is_usable())).filter(
        "usable"
    )
    raw_status_counts = valid_df.groupBy("status").count()
    return (
        raw_status_counts.groupBy(orders.clean_status().alias("status"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("spellings"))
        .withColumn("allowed", F.col("status").isin(*orders.ALLOWED_STATUSES))
    )


def unparsed_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count quantities, prices and dates that fail to parse, separately from missing values.

    Parse errors never fail a run, so a rising ``unparsed_rows`` is the only sign of a new format.
    """
    columns = ("quantity", "price", "order_date")
    parse_flags = F.struct(
        *(orders.parsed(name).isNotNull().alias(name) for name in columns)
    )
    flagged_df = Shop(spark, source).orders_deduped.withColumn(
        "read", evaluate_once(parse_flags)
    )
    is_usable = F.col("read.quantity") & F.col("read.price")

    def count_outcomes(name: str) -> Column:
        is_missing = F.col(name).isNull()
        is_parsed = F.col(f"read.{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_missing).alias("missing_rows"),
            F.count_if(is_parsed).alias("parsed_rows"),
            F.count_if(~is_missing & ~is_parsed).alias("unparsed_rows"),
            F.count_if(is_usable & ~is_parsed).alias("null_in_clean"),
        )

    return flagged_df.agg(F.array(*map(count_outcomes, columns)).alias("rows")).select(
        F.inline("rows")
    )


def reconcile_revenue(
    spark: SparkSession, source: str, min_orders: int | None = None
) -> DataFrame:
    """Verify that no order was dropped or double-counted in the customer summary.

    Summary revenue, unassigned revenue and revenue excluded by ``min_orders`` must add up to total
    clean revenue. The summary and clean orders are read from the source, and are derived from the
    raw feeds only if missing. ``min_orders`` defaults to the threshold that the stored summary was
    built with.
    """
    shop = Shop(spark, source)
    table = "customer_order_summary"
    if min_orders is None:
        min_orders = steps.read_lineage(Warehouse(spark, source), table).get(
            "min_orders", 1
        )
    has_clean_orders = has_table(spark, source, "clean_orders")
    clean_df = shop.table("clean_orders") if has_clean_orders else shop.order_amounts
    if has_table(spark, source, table):
        return reconcile(clean_df, shop.table(table), min_orders)
    return reconcile(
        clean_df,
        revenue.summarize(clean_df, shop.current("name"), min_orders),
        min_orders,
    )


def reconcile(
    clean_df: DataFrame, summary_df: DataFrame, min_orders: int = 1
) -> DataFrame:
    """Reconcile a customer summary with the clean orders, to a cent plus floating-point error."""
    is_assigned = F.col("customer_id") != revenue.UNASSIGNED_ID
    amount = F.col("amount")
    expected_df = clean_df.groupBy(revenue.account_id()).agg(
        F.sum("line_total").alias("amount"),
        F.sum(F.abs("line_total")).alias("turnover"),
        (F.count("order_id") < F.lit(min_orders)).alias("too_few"),
    )
    totals = union_all(
        [expected_df, summary_df.select("customer_id", "total_revenue")]
    ).agg(
        total(amount).alias("clean_revenue"),
        total(F.when(is_assigned, F.col("total_revenue"))).alias("attributed_revenue"),
        total(F.when(~is_assigned, amount)).alias("unassigned_revenue"),
        total(F.when(is_assigned & F.col("too_few"), amount)).alias("excluded_revenue"),
        total("turnover").alias("turnover"),
    )
    actual = (
        F.col("attributed_revenue")
        + F.col("unassigned_revenue")
        + F.col("excluded_revenue")
    )
    is_balanced = (
        F.abs(actual - F.col("clean_revenue")) < 0.01 + F.col("turnover") * 1e-9
    )
    return totals.withColumn("balanced", is_balanced).drop("turnover")


def check_tables(snapshot: Snapshot, raw_customers: DataFrame) -> DataFrame:
    """Run data-quality checks on the derived tables and return one row per check, pass or fail."""

    def summarize_checks(
        counts_df: DataFrame, failures: dict[str, Column]
    ) -> DataFrame:
        totals = counts_df.agg(
            total("count").alias("checked_rows"),
            *(total(failed_rows).alias(name) for name, failed_rows in failures.items()),
        )
        checked_rows = F.col("checked_rows")
        return totals.select(
            explode_rows(
                {
                    "check_name": name,
                    "checked_rows": checked_rows,
                    "failed_rows": F.col(name),
                }
                for name in failures
            )
        )

    count = F.col("count")
    is_unassigned = F.col("customer_id").isNull()
    primary_keys = {
        "orders_deduped": "order_id",
        "customer_order_summary": "customer_id",
    }
    key_checks = [
        summarize_checks(
            snapshot.read(table).groupBy(key).count(),
            {f"{key}_unique": F.when(count > 1, count)},
        )
        for table, key in primary_keys.items()
    ]
    row_failures = {
        "order_id_present": F.col("order_id").isNull(),
        "order_date_parsed": F.col("order_date").isNull(),
        "status_allowed": ~F.col("status")
        .isin(*orders.ALLOWED_STATUSES)
        .eqNullSafe(True),
    }
    per_customer = (
        snapshot.read("clean_orders")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in row_failures.items()
            ),
        )
    )
    known_customers = customers.current_fields(raw_customers).withColumn(
        "known", F.lit(True)
    )
    row_checks = summarize_checks(
        per_customer.join(known_customers, "customer_id", "left"),
        {name: F.col(name) for name in row_failures}
        | {
            "customer_id_present": F.when(is_unassigned, count),
            "customer_known": F.when(~is_unassigned & F.col("known").isNull(), count),
        },
    )
    return union_all([*key_checks, row_checks]).withColumn(
        "passed", F.col("failed_rows") == 0
    )


def validate_warehouse(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the stored derived tables and write the validation report.

    If any required table is missing, the warehouse is built from the source first.
    """
    store = Warehouse(spark, warehouse)
    required_tables = {"orders_deduped", "clean_orders", "customer_order_summary"}
    if not required_tables <= set(store.snapshot().names()):
        build_derived_tables(source, store, stop_after="customer_order_summary")
    checks = check_tables(store.snapshot(), Shop(spark, source).raw_customers)
    return store.replace("validation_report", checks)


def join_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure how join fan-out would inflate rows and revenue if either feed kept its duplicates.

    The fan-out join is never executed: per-customer totals are multiplied by record counts.
    """
    shop = Shop(spark, source)
    variants = {False: orders.clean(shop.raw_orders), True: shop.order_amounts}
    totals = (
        union_all(
            df.select(
                revenue.account_id(), F.lit(is_deduped).alias("deduped"), "line_total"
            )
            for is_deduped, df in variants.items()
        )
        .groupBy("customer_id", "deduped")
        .agg(F.count("*").alias("rows"), F.sum("line_total").alias("amount"))
    )
    record_counts = shop.raw_customers.groupBy("customer_id").agg(
        F.count("*").alias("records")
    )

    def build_scenario(dedup_orders: bool, dedup_customers: bool) -> Column:
        fanout = F.lit(1) if dedup_customers else F.coalesce("records", F.lit(1))
        weight = F.when(F.col("deduped") == dedup_orders, fanout)
        return F.struct(
            F.lit(dedup_orders).alias("dedup_orders"),
            F.lit(dedup_customers).alias("dedup_customers"),
            total(F.col("rows") * weight).alias("joined_rows"),
            total(F.col("amount") * weight).alias("revenue"),
        )

    scenarios = F.array(
        *(build_scenario(left, right) for left in variants for right in variants)
    )
    joined_df = totals.join(record_counts, "customer_id", "left")
    return joined_df.agg(scenarios.alias("outcomes")).select(F.inline("outcomes"))


def unattributed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return clean orders whose revenue cannot be attributed to a known customer.

    The reason is "no_customer" for a null id, or "unknown_customer" for an unmatched id.
    """
    shop = Shop(spark, source)
    clean_df = shop.clean("order_id", "customer_id", "order_date", "line_total")
    unmatched_df = shop.join_customers(clean_df, shop.current(), "left_anti")
    reason = F.when(F.col("customer_id").isNull(), "no_customer").otherwise(
        "unknown_customer"
    )
    return unmatched_df.select(*clean_df.columns, reason.alias("reason"))


def customers_without_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return known customers who have no clean orders and are therefore missing from the summary.

    The reason is "only_unusable" if cleaning dropped their orders, "reassigned" if they only appear
    on superseded order versions, and "never_ordered" otherwise.
    """
    shop = Shop(spark, source)
    latest_df = shop.newest("customer_id", "quantity", "price")
    latest_df = latest_df.select("customer_id", orders.is_usable().alias("usable"))
    referenced_customers = (
        union_all([latest_df, shop.raw_orders.select("customer_id")])
        .groupBy("customer_id")
        .agg(F.bool_or("usable").alias("usable"), F.count("*").alias("mentions"))
    )
    reason = (
        F.when(F.col("usable").isNotNull(), "only_unusable")
        .when(F.col("mentions").isNotNull(), "reassigned")
        .otherwise("never_ordered")
    )
    return (
        shop.current("name", "signup_date")
        .join(referenced_customers, "customer_id", "left")
        .filter(~F.col("usable").eqNullSafe(True))
        .select("customer_id", "name", "signup_date", reason.alias("reason"))
    )


def price_band_violations(
    spark: SparkSession, source: str, tolerance: float = 0.1
) -> DataFrame:
    """Return clean orders with no list price, or priced over a cent outside its tolerance band.

    A price such as "6,40" silently parses as 640, which only a list price comparison can detect.
    """
    shop = Shop(spark, source)
    list_price = F.col("list_price")

    def exceeds_one_cent(excess: Column) -> Column:
        # The epsilon stops floating-point error from flagging a difference of exactly one cent.
        return excess > 0.01 + 1e-9

    reason = (
        F.when(list_price.isNull(), "unlisted")
        .when(exceeds_one_cent(list_price * (1 - tolerance) - F.col("price")), "low")
        .when(exceeds_one_cent(F.col("price") - list_price * (1 + tolerance)), "high")
    )
    return (
        shop.join_prices(shop.clean("order_id", "sku", "price"))
        .select("order_id", "sku", "price", "list_price", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def suspected_double_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that duplicate another's customer, SKU, quantity, price and date under a new id.

    Deduplication by id cannot catch these. Each is linked to the smallest order id in its group.
    """
    shop = Shop(spark, source)
    match_cols = ["customer_id", "sku", "quantity", "price", "order_date"]
    grouped_df = with_group_aggregates(
        shop.clean_orders.select("order_id", *match_cols).dropna(),
        detect_skewed_keys(shop.raw_orders, match_cols, prepare=orders.clean),
        first_order_id=F.min("order_id"),
        group_size=F.count("*"),
    )
    line_total = (F.col("quantity") * F.col("price")).alias("line_total")
    return grouped_df.filter(F.col("order_id") != F.col("first_order_id")).select(
        "order_id", "first_order_id", "customer_id", line_total, "group_size"
    )


def customer_order_lookup(
    spark: SparkSession, source: str, customer_id: int | None = None
) -> DataFrame:
    """Return a customer's clean orders and their raw record counts, to trace a summary row.

    Defaults to the customer with the most rows in the raw feed.
    """
    shop = Shop(spark, source)
    raw_df = shop.raw_orders
    if customer_id is None:
        counts = raw_df.dropna(subset="customer_id").groupBy("customer_id").count()
        top_customer = counts.orderBy(F.desc("count"), "customer_id").first()
        customer_id = top_customer and top_customer.customer_id
    is_customer = F.col("customer_id") == F.lit(customer_id)
    if shop.is_built("orders_deduped"):
        clean_df = shop.clean_orders.filter(is_customer)
        ids = prefilter_by_keys(raw_df.select("order_id"), clean_df, "order_id")
        counts = ids.groupBy(F.col("order_id").alias("counted")).agg(
            F.count("*").alias("copies")
        )
        return clean_df.join(
            counts, F.col("order_id").eqNullSafe(F.col("counted"))
        ).drop("counted")
    # An order's latest version determines its customer, so all of its versions are needed.
    versions = prefilter_by_keys(
        raw_df, materialize(raw_df.filter(is_customer).select("order_id")), "order_id"
    )
    latest_df = orders.deduplicate_orders(versions, copies=F.count("*")).filter(
        is_customer
    )
    clean_df = orders.clean(latest_df.drop("updated_at"))
    return clean_df.select(*clean_df.drop("copies").columns, "copies")
