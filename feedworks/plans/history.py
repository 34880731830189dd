"""Change history across builds, order versions and customer versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.common import is_distinct_from, total
from feedworks.functions.dates import (
    NO_MONTH,
    month_label,
    month_number,
    seconds_between,
)
from feedworks.functions.tags import distinct_tags
from feedworks.model import customers, orders
from feedworks.model.shop import Shop
from feedworks.operators.dedup import highest_ranked
from feedworks.operators.joins import prefilter_by_keys, union_all
from feedworks.operators.ordering import with_neighbours
from feedworks.operators.skew import detect_skewed_keys
from feedworks.schemas import CUSTOMER, ORDER
from feedworks.session import run_concurrently
from feedworks.sources.batches import has_changed, list_deliveries, require_deliveries
from feedworks.sources.scratch import materialize
from feedworks.sources.tables import fingerprint
from feedworks.sources.warehouse import Transaction, Warehouse

MONTHLY_ORDERS = "clean_orders_by_month"


def compute_order_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return order_id and the old and new clean rows for orders changed by incoming raw records.

    ``old`` or ``new`` is null if there is no clean row. Only orders in ``incoming_df`` are checked.
    """
    rank = orders.copy_rank()
    records = union_all(
        [
            prefilter_by_keys(existing_df, incoming_df, "order_id").withColumn(
                "is_old", F.lit(True)
            ),
            incoming_df.select(*ORDER.names),
        ]
    )
    latest = records.groupBy("order_id").agg(
        F.max(F.when(F.col("is_old"), rank)).alias("old"), F.max(rank).alias("new")
    )
    pairs = latest.filter(is_distinct_from(F.col("old"), F.col("new")))
    for side, other in (("old", "new"), ("new", "old")):
        parsed = orders.parse_orders(
            pairs.select("order_id", other, f"{side}.*").drop("updated_at")
        )
        row = F.when(
            F.col("line_total").isNotNull(), F.struct(*parsed.drop(other).columns)
        )
        pairs = parsed.select("order_id", other, row.alias(side))
    return pairs.filter(is_distinct_from(F.col("old"), F.col("new")))


def clean_order_changes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the inserts, updates and deletes that incremental batches make to the clean orders.

    Downstream consumers can apply this change feed instead of reloading the table. The stored table
    holds the full old and new rows. Formatting-only differences are ignored, and an order
    superseded by an invalid record is a delete.
    """
    shop = Shop(spark, source)
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changes = compute_order_changes(shop.raw_orders, shop.table("order_batches"))
    changes = changes.withColumn("change", change_type)
    stored = Warehouse(spark, warehouse).replace("clean_order_changes", changes)
    comparison_columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("customer_id", "status", "line_total")
        for side in ("old", "new")
    ]
    return stored.select("order_id", "change", *comparison_columns)


def _order_month(order_date: str = "order_date") -> Column:
    return F.coalesce(
        F.substring(F.col(order_date).cast("string"), 1, 7), F.lit(NO_MONTH)
    )


def restate_months(tx: Transaction, changes: DataFrame) -> list[str]:
    """Apply materialized `compute_order_changes` output by month; return the months rewritten."""
    rows = changes.select(
        F.explode(F.array_compact(F.array("old", "new"))).alias("row")
    )
    affected_months = rows.select(_order_month("row.order_date")).distinct()
    months = [month for (month,) in affected_months.collect()]
    changed_ids = changes.select(F.col("order_id").alias("changed"))
    unchanged = tx.read_parts(MONTHLY_ORDERS, months).join(
        changed_ids, F.col("order_id").eqNullSafe(F.col("changed")), "left_anti"
    )
    upserts = changes.filter(F.col("new").isNotNull()).select("new.*")
    if months:
        tx.replace_parts(
            MONTHLY_ORDERS,
            unchanged.unionByName(upserts),
            _order_month(),
            dropping=months,
        )
    return months


def restate_order_months(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store clean orders partitioned by month, then overwrite only the partitions batches change.

    Reports each month's row count before and after, and whether its partition was rewritten. A date
    change can affect two months. Reruns apply only new batches, unless ``raw_orders`` or an applied
    batch has changed. Each run commits atomically.
    """
    shop = Shop(spark, source)
    store = Warehouse(spark, warehouse)
    job = "restate_order_months"
    available, base_fingerprint = run_concurrently(
        spark,
        lambda: list_deliveries(spark, source, ["order_batches"]),
        lambda: fingerprint(spark, source, "raw_orders"),
    )
    applied = set(map(tuple, store.progress(job).get("deliveries", ())))
    # Stored rows have no timestamps, so each run needs the earlier raw records to rank new ones.
    require_deliveries(applied, available, job)
    restart = store.progress(job).get(
        "started_from"
    ) != base_fingerprint or has_changed(applied, available)
    batches = shop.table("order_batches")
    is_applied = F.col("batch_no").isin(
        [] if restart else [batch_no for batch_no, *_ in applied]
    )
    existing_df = shop.raw_orders.union(batches.filter(is_applied).select(*ORDER.names))

    def load_baseline() -> DataFrame:
        if restart:
            tx.replace_parts(
                MONTHLY_ORDERS, shop.clean_orders, _order_month(), dropping=()
            )
        return tx.read(MONTHLY_ORDERS).select("order_date")

    def find_changes() -> DataFrame:
        return materialize(
            compute_order_changes(existing_df, batches.filter(~is_applied))
        )

    with store.transaction(job, restart) as tx:
        before, changes = run_concurrently(spark, load_baseline, find_changes)
        months = restate_months(tx, changes)
        tx.progress = {
            "started_from": base_fingerprint,
            "deliveries": sorted(available),
        }
    after = tx.read(MONTHLY_ORDERS).select("order_date", "line_total")
    per_month = (
        union_all([before, after])
        .groupBy(month_number(F.col("order_date")).alias("order_month"))
        .agg(
            F.count_if(F.col("line_total").isNull()).alias("rows_before"),
            F.count("line_total").alias("rows_after"),
            total("line_total").alias("revenue_after"),
        )
        .withColumn("order_month", month_label(F.col("order_month")))
    )
    return per_month.withColumn("rewritten", F.col("order_month").isin(months))


def revenue_as_known_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute point-in-time monthly revenue as of each past month end.

    Shows how much late-arriving records restate closed months. To avoid a rebuild per month, an
    order's latest version in a month is treated as valid until the next month in which it has one.
    Versions are aggregated by validity interval, and only the aggregates are exploded into months.
    """
    records = Shop(spark, source).raw_orders.filter(F.col("updated_at").isNotNull())
    records = records.withColumn("since", month_number(F.col("updated_at")))
    valid_until = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    versions = highest_ranked(records, ["order_id", "since"], orders.copy_rank())
    month = month_number(F.col("order_date")).alias("month")
    versions = orders.parse_orders(versions).select(
        "since", valid_until.alias("until"), month, "line_total"
    )
    interval_totals = (
        versions.filter(F.col("line_total").isNotNull())
        .groupBy("since", "until", "month")
        .agg(F.count("*").alias("row_count"), F.sum("line_total").alias("revenue"))
    )
    feed_months = (
        records.select("since").distinct().agg(F.collect_list("since")).scalar()
    )
    covered_months = F.filter(
        "feed_months",
        lambda month: (month >= F.col("since"))
        & F.coalesce(month < F.col("until"), F.lit(True)),
    )
    return (
        interval_totals.withColumn("feed_months", feed_months)
        .withColumn("as_of", F.explode(covered_months))
        .groupBy(
            month_label(F.col("as_of")).alias("as_of_month"),
            month_label(F.col("month")).alias("order_month"),
        )
        .agg(F.sum("row_count").alias("row_count"), F.sum("revenue").alias("revenue"))
    )


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count status transitions between consecutive order versions, with their mean duration.

    Backward transitions, such as completed to pending, suggest a producer is replaying old states.
    Exact duplicates count once, and an order id skewed by retries is split across several tasks.
    """
    records = Shop(spark, source).raw_orders.dropna(subset=["order_id", "updated_at"])
    transitions = with_neighbours(
        records, orders.COPY_RANK, detect_skewed_keys(records, ["order_id"])
    )
    seconds = seconds_between(F.col("previous.updated_at"), F.col("updated_at"))
    return (
        transitions.filter(F.col("previous").isNotNull())
        .groupBy(
            orders.clean_status("previous.status").alias("from_status"),
            orders.clean_status().alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            (F.avg(seconds.cast("double")) / 3600).alias("mean_hours"),
        )
    )


def customer_version_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store the full record of every customer version, with its next version and what changed.

    Supports auditing when a contact, address or tag changed. Includes the incremental batches.
    """
    shop = Shop(spark, source)
    records = shop.raw_customers.unionByName(
        shop.table("customer_batches").select(*CUSTOMER.names)
    )
    key_columns = ["customer_id", "record_version"]
    records = records.dropna(subset=key_columns)
    versions = with_neighbours(
        highest_ranked(records, key_columns, customers.record_rank()),
        ["record_version"],
        detect_skewed_keys(records, ["customer_id"]),
    )

    def any_field_changed(*paths: str) -> Column:
        return is_distinct_from(
            F.struct(*paths), F.struct(*(f"previous.{path}" for path in paths))
        )

    current_tags = distinct_tags("tags")
    previous_tags = distinct_tags("previous.tags")
    changes = {
        "contact_changed": any_field_changed("name", "email"),
        "address_changed": any_field_changed(
            "address.city", "address.state", "address.zip"
        ),
        "tags_added": F.size(F.array_except(current_tags, previous_tags)),
        "tags_removed": F.size(F.array_except(previous_tags, current_tags)),
    }
    history = versions.select(
        *CUSTOMER.names,
        F.col("next.record_version").alias("next_version"),
        F.col("next").isNull().alias("is_current"),
        *(
            F.when(F.col("previous").isNotNull(), expr).alias(name)
            for name, expr in changes.items()
        ),
    )
    stored = Warehouse(spark, warehouse).replace("customer_version_history", history)
    return stored.select(*key_columns, "name", "next_version", "is_current", *changes)
