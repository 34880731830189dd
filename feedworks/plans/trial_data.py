"""Generate test feeds by sampling real feeds or injecting realistic defects into clean tables.

The clean tables ``orders``, ``customer`` and ``nation`` use TPC-H column names. All randomness is
derived from the row key and the seed, so results are reproducible on any cluster.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import constant_map
from feedworks.functions.dates import date_spellings
from feedworks.functions.draws import uniform
from feedworks.functions.money import money_spellings
from feedworks.functions.tags import tag_text
from feedworks.functions.text import label_spellings
from feedworks.model import customers, orders, revenue
from feedworks.model.shop import Shop
from feedworks.operators import perturb
from feedworks.operators.joins import salted_join, union_all
from feedworks.operators.profile import key_profile
from feedworks.operators.skew import detect_skewed_keys
from feedworks.schemas import ADDRESS, CUSTOMER, ORDER
from feedworks.session import run_concurrently
from feedworks.sources.publications import publish, read_publication
from feedworks.sources.scratch import scratch_folder
from feedworks.sources.tables import read_table
from feedworks.sources.warehouse import Transaction, Warehouse

# Relative frequency of each money, date and status format in upstream feeds.
MONEY_STYLES = {"grouped": 55, "plain": 25, "padded": 12, "dollar": 8}
DATE_STYLES = {"named": 50, "iso": 30, "us": 20}
STATUS_STYLES = {"plain": 4, "capital": 1, "upper": 1, "padded": 1}

# Fraction of null values per column in upstream feeds.
ORDER_NULL_FRACTIONS = {"customer_id": 0.02, "quantity": 0.015, "price": 0.015}
ADDRESS_NULL_FRACTIONS = {"address.zip": 0.08, "address.city": 0.03}

# Fractions of orders that are re-sent and of customers that get a second version.
RESENT_FRACTION = 0.06
REVISED_FRACTION = 0.05

# Possible statuses of a re-sent order, and the labels for the clean table's status codes.
RESENT_STATUSES = ["completed", "Completed", "shipped", "SHIPPED"]
STATUS_CODES = {"F": "completed", "O": "pending", "P": "shipped"}

_STYLES = {
    "price": (money_spellings, MONEY_STYLES),
    "order_date": (date_spellings, DATE_STYLES),
    "status": (label_spellings, STATUS_STYLES),
}


def _read_source_orders(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "orders").selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS customer_id",
        "o_totalprice AS price",
        "o_orderstatus AS status",
        "CAST(o_orderdate AS date) AS order_date",
        "CAST(o_orderdate AS timestamp_ntz) AS updated_at",
    )


def _vary_column_format(df: DataFrame, column: str, seed: int) -> DataFrame:
    return perturb.randomize_format(df, "order_id", column, *_STYLES[column], seed)


def _add_resent_orders(df: DataFrame, share: float, seed: int) -> DataFrame:
    replacements = {"status": RESENT_STATUSES}
    return perturb.resend(
        df, "order_id", "updated_at", share, orders.RESEND_HOURS, replacements, seed
    )


def _build_versioned_customers(
    spark: SparkSession, source: str, share: float, seed: int
) -> DataFrame:
    flat_df = read_table(spark, source, "customer")
    by_nation = read_table(spark, source, "nation").groupBy(
        F.col("n_nationkey").alias("c_nationkey")
    )
    address = F.struct(
        F.lit(None).alias("city"), "state", F.lit(None).alias("zip")
    ).cast(ADDRESS)
    v1_df = flat_df.join(
        by_nation.agg(F.max("n_name").alias("state")), "c_nationkey", "left"
    ).select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("name"),
        F.lit(1).alias("record_version"),
        address.alias("address"),
        F.array_compact(F.array("c_mktsegment")).alias("tags"),
    )
    revised_df = v1_df.filter(uniform(seed, "revise", "customer_id") < share).drop(
        "tags"
    )
    segments_df = flat_df.select(F.col("c_mktsegment").alias("tag")).dropna().distinct()
    v2_df = perturb.sample_tags(revised_df, "customer_id", segments_df, seed)
    return v1_df.unionByName(v2_df.withColumn("record_version", F.lit(2))).to(CUSTOMER)


def vary_money_text(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Render the amounts of the clean ``orders`` table in the four upstream formats.

    Parsing must recover each amount to the cent, which gives a round-trip test at any scale.
    """
    formatted_df = _vary_column_format(
        _read_source_orders(spark, source), "price", seed
    )
    return formatted_df.select("order_id", "style", "price")


def vary_date_text(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Render the dates of the clean ``orders`` table in the three upstream formats.

    ``source_date`` is the expected result of parsing ``order_date``.
    """
    orders_df = _read_source_orders(spark, source).withColumn(
        "source_date", F.col("order_date")
    )
    formatted_df = _vary_column_format(orders_df, "order_date", seed)
    return formatted_df.select("order_id", "source_date", "style", "order_date")


def vary_status_labels(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Vary the case and whitespace of the statuses of clean orders.

    ``status`` is the expected result of normalising ``varied_status``.
    """
    labels_df = (
        Shop(spark, source)
        .clean("order_id", "status")
        .withColumn("label", F.col("status"))
    )
    return _vary_column_format(labels_df, "status", seed).selectExpr(
        "order_id", "label AS status", "style", "status AS varied_status"
    )


def resend_orders(
    spark: SparkSession, source: str, seed: int = 0, share: float = RESENT_FRACTION
) -> DataFrame:
    """Add one or two later versions, with a new status, to a fraction of the clean ``orders`` table.

    Two versions can get the same timestamp, so the result also tests deduplication tie-breaking.
    """
    versions_df = _add_resent_orders(_read_source_orders(spark, source), share, seed)
    return versions_df.select(
        "order_id", "copy_no", "customer_id", "status", "updated_at"
    )


def inject_nulls(
    spark: SparkSession, source: str, warehouse: str | None = None, seed: int = 0
) -> DataFrame:
    """Write both feeds with a fraction of their values set to null, and return the removed values.

    The result is the ground truth for testing jobs that detect or impute missing values.
    """
    shop = Shop(spark, source)
    orders_df = shop.orders_deduped.dropna(subset="order_id")
    feeds = {
        "spoiled_orders": perturb.blank_values(
            orders_df, "order_id", ORDER_NULL_FRACTIONS, seed
        ),
        "spoiled_customers": perturb.blank_values(
            shop.current_customers, "customer_id", ADDRESS_NULL_FRACTIONS, seed
        ),
    }

    def write_feed(tx: Transaction, name: str, feed_df: DataFrame) -> DataFrame:
        # The prepended null yields the feed row itself; other elements yield the removed values.
        exploded_df = feed_df.select(
            "*", F.inline(F.array_prepend("blanked", F.lit(None)))
        )
        columns_by_table = {
            name: feed_df.drop("blanked").columns,
            f"{name}_losses": ["column_name", "key_id", "old_value"],
        }
        target_table = F.when(F.col("column_name").isNull(), name).otherwise(
            f"{name}_losses"
        )
        tx.route(exploded_df, target_table, columns_by_table, replace=True)
        return tx.read(f"{name}_losses")

    with Warehouse(spark, warehouse).transaction() as tx:
        return union_all(
            run_concurrently(
                spark, *(partial(write_feed, tx, *feed) for feed in feeds.items())
            )
        )


def version_customers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    seed: int = 0,
    share: float = REVISED_FRACTION,
) -> DataFrame:
    """Convert the flat ``customer`` table to a nested feed with a second version of some records.

    The first version is tagged with the customer's segment, the second with up to three segments.
    Joining without deduplicating versions double-counts those customers' orders.
    """
    feed_df = _build_versioned_customers(spark, source, share, seed)
    stored_df = Warehouse(spark, warehouse).replace("versioned_customers", feed_df)
    tags = tag_text("tags").alias("tag_list")
    return stored_df.select(
        "customer_id", "record_version", "name", "address.state", tags
    )


def publish_trial_feeds(
    spark: SparkSession, source: str, location: str | None = None, seed: int = 0
) -> DataFrame:
    """Publish the clean tables as a dirty CSV order feed and a versioned JSON customer feed.

    All defect types are applied to the orders, each of which has quantity 1 at its total price. The
    ``orders`` and ``customers`` folders can be passed to `rebuild_warehouse` with ``json_lines`` as
    a load test with a known result. Returns the row and key counts of both feeds as read back.
    """
    orders_df = _read_source_orders(spark, source).withColumns(
        {"quantity": F.lit(1), "status": constant_map(STATUS_CODES)[F.col("status")]}
    )
    for column in _STYLES:
        orders_df = _vary_column_format(orders_df, column, seed)
    orders_df = perturb.blank_values(orders_df, "order_id", ORDER_NULL_FRACTIONS, seed)
    customers_df = _build_versioned_customers(spark, source, REVISED_FRACTION, seed)
    feeds = [
        (
            "orders",
            "csv",
            "order_id",
            _add_resent_orders(orders_df, RESENT_FRACTION, seed).to(ORDER),
        ),
        ("customers", "json", "customer_id", customers_df),
    ]
    location = location or scratch_folder(spark)

    def publish_and_profile(
        feed: str, file_format: str, key: str, df: DataFrame
    ) -> DataFrame:
        path = publish(df, location, feed, file_format)
        profile_df = key_profile(
            read_publication(spark, path, file_format, df.schema), key
        )
        return profile_df.select(F.lit(feed).alias("feed"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(publish_and_profile, *feed) for feed in feeds)
        )
    )


def sample_customer_feeds(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    seed: int = 0,
    share: float = 0.1,
) -> DataFrame:
    """Write both raw feeds for a sample of customers and return the sample's summary.

    A sampled customer keeps all record versions, and all versions of the orders currently assigned
    to them. Their summary row therefore matches the one computed from the full feeds.
    """
    if warehouse is not None and warehouse.rstrip("/") == source.rstrip("/"):
        raise ValueError(
            "the sample would replace its own source: choose another warehouse"
        )
    shop = Shop(spark, source)
    is_sampled = uniform(seed, "sample", "customer_id") < share
    # Wrap the order id in a struct to make the join null-safe.
    join_key = F.struct("order_id").alias("order")
    order_customers_df = shop.newest("order_id", "customer_id").select(
        join_key, revenue.account_id()
    )
    orders_df = shop.raw_orders.select("*", join_key)
    # Include the partition id in the salt, since nothing else distinguishes exact duplicates.
    salt = F.hash("updated_at", F.spark_partition_id())
    sampled_keys_df = order_customers_df.filter(is_sampled).select("order")
    sampled_df = salted_join(
        orders_df,
        sampled_keys_df,
        detect_skewed_keys(orders_df, ["order"]),
        salt,
        "left_semi",
    )
    feeds = {
        "raw_orders": sampled_df.select(*ORDER.names),
        "raw_customers": customers.drop_null_customer_ids(shop.raw_customers).filter(
            is_sampled
        ),
    }
    with Warehouse(spark, warehouse).transaction() as tx:
        run_concurrently(spark, *(partial(tx.replace, *feed) for feed in feeds.items()))
    sample_shop = Shop(spark, tx.location)
    return revenue.summarize(sample_shop.order_amounts, sample_shop.current("name"))
