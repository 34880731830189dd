"""Identity resolution: find customers who registered more than once and merge their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import normalize_or_null
from feedworks.model import customers
from feedworks.model.shop import Shop
from feedworks.operators.components import connected_components, star_edges
from feedworks.operators.similarity import near_duplicates
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.schemas import ADDRESS
from feedworks.session import run_concurrently
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse


def _linked_customers(contacts: DataFrame) -> DataFrame:
    """Return customer_id and component for customers that share an email, or a name and zip."""
    edges = star_edges(contacts, "customer_id", [["email"], ["name", "zip"]])
    return connected_components(edges).withColumnRenamed("node", "customer_id")


def customer_identity_clusters(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared email, or name and zip.

    Stores each id's cluster, identified by its smallest id, with the cluster's size and revenue.
    """
    shop = Shop(spark, source)
    contacts = materialize(
        customers.contact_details(shop.raw_customers).drop("city", "state")
    )
    components, totals = run_concurrently(
        spark,
        lambda: _linked_customers(contacts),
        lambda: materialize(shop.customer_totals),
    )
    members = (
        contacts.select("customer_id")
        .join(components, "customer_id", "left")
        .join(totals, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    clusters = with_group_aggregates(
        members,
        detect_skewed_keys(components, ["component"]),
        cluster_id=F.min("customer_id"),
        cluster_size=F.count("*"),
        cluster_revenue=F.sum(F.coalesce("total_revenue", F.lit(0.0))),
    ).select("customer_id", "cluster_id", "cluster_size", "cluster_revenue")
    return Warehouse(spark, warehouse).replace("customer_identity_clusters", clusters)


def merged_customer_records(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store a golden record per `customer_identity_clusters` cluster, to contact each buyer once.

    The name and email each come from the latest registration with a valid value. The address is
    the most complete one, taken as a unit, with ties broken by latest registration. ``signup_date``
    is the earliest, and ``id_count`` is the number of ids merged.
    """
    records = materialize(Shop(spark, source).current_customers)
    components = _linked_customers(
        customers.normalize_contact_details(customers.flatten(records))
    )
    address_score = sum(
        normalize_or_null(f"address.{name}").isNotNull().cast("int")
        for name in ADDRESS.names
    )

    def select_best_value(name: str, score: Column) -> Column:
        rank = F.when(score > 0, F.struct(score, "signup_date", "customer_id"))
        return F.max_by(name, rank).alias(name)

    merged = (
        records.join(components, "customer_id", "left")
        .groupBy(F.coalesce("component", "customer_id").alias("component"))
        .agg(
            F.min("customer_id").alias("cluster_id"),
            F.count("*").alias("id_count"),
            select_best_value(
                "name", normalize_or_null("name").isNotNull().cast("int")
            ),
            select_best_value("email", F.col("email").contains("@").cast("int")),
            F.min("signup_date").alias("signup_date"),
            select_best_value("address", address_score),
        )
    )
    stored = Warehouse(spark, warehouse).replace(
        "merged_customers", merged.drop("component")
    )
    return stored.select("*", "address.*").drop("address")


def near_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of customers in the same zip whose names are within an edit distance of 1.

    These are merge candidates. An edit inserts, deletes or replaces one character; case and
    surrounding spaces are ignored. Finds every match without an all-pairs comparison per zip.
    """
    contacts = customers.contact_details(Shop(spark, source).raw_customers)
    contacts = materialize(contacts.select("customer_id", "zip", "name").dropna())
    pairs = near_duplicates(contacts, "customer_id", "name", ["zip"])
    return pairs.toDF("customer_id_a", "customer_id_b", "zip", "edits")
