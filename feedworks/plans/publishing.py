"""Publish the raw feeds as files for downstream systems and verify their completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import whole_seconds
from feedworks.model import customers
from feedworks.model.shop import Shop
from feedworks.operators.joins import union_all
from feedworks.operators.profile import row_differences
from feedworks.plans import landing
from feedworks.schemas import CUSTOMER, ORDER
from feedworks.sources.files import FileSystem, join_uri
from feedworks.sources.publications import publish, read_publication
from feedworks.sources.scratch import scratch_folder
from feedworks.sources.warehouse import Warehouse


def publish_orders_csv(
    spark: SparkSession, source: str, location: str | None = None, feed: str = "orders"
) -> DataFrame:
    """Publish the order feed as CSV files with headers and return the rows read back.

    The round trip is lossless, except that empty strings become null and fractional seconds are
    dropped. Republishing overwrites ``<location>/<feed>``.
    """
    path = publish(
        Shop(spark, source).raw_orders, location or scratch_folder(spark), feed, "csv"
    )
    return read_publication(spark, path, "csv", ORDER)


def publish_customers_json(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    feed: str = "customers",
) -> DataFrame:
    """Publish the customer feed as nested JSON Lines, then read it back and return it flattened.

    Nulls are written explicitly, so readers can distinguish a null address from one with null fields.
    """
    raw_df = Shop(spark, source).raw_customers
    path = publish(raw_df, location or scratch_folder(spark), feed, "json")
    published_df = read_publication(spark, path, "json", CUSTOMER)
    flat_df = customers.flatten(
        published_df.withColumn("has_address", F.col("address").isNotNull())
    )
    return flat_df.select(*flat_df.drop("has_address").columns, "has_address")


def verify_published_feeds(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest the published files as a regular delivery and count rows that differ from the feeds.

    Detects stale or corrupt files, and values that a strict reader would reject. Feeds missing
    from ``location`` are published first.
    """
    shop = Shop(spark, source)
    location = location or scratch_folder(spark)
    for feed, job in {
        "orders": publish_orders_csv,
        "customers": publish_customers_json,
    }.items():
        if not FileSystem(spark, location).exists(join_uri(location, feed)):
            job(spark, source, location, feed)
    warehouse = Warehouse(spark)
    landing.land(
        warehouse,
        join_uri(location, "orders"),
        join_uri(location, "customers"),
        json_lines=True,
    )

    string_columns = [
        name for name, dtype in shop.raw_orders.dtypes if dtype == "string"
    ]
    csv_conversions = {name: F.nullif(name, F.lit("")) for name in string_columns}
    csv_conversions["updated_at"] = whole_seconds(F.col("updated_at"))
    expected = {
        "raw_orders": shop.raw_orders.withColumns(csv_conversions),
        "raw_customers": shop.raw_customers,
    }
    report_df = union_all(
        row_differences(df, warehouse.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in expected.items()
    )
    return report_df.withColumn(
        "passed", F.col("missing_rows") + F.col("extra_rows") == 0
    )
