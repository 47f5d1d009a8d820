"""Entity resolution for related customer records that the exact name-and-email key misses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import join_aggregated
from starloom.operators.components import connected_components, edges_from_shared_values
from starloom.operators.similarity import within_one_edit
from starloom.storage.scratch import materialize


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by email or by name and birthday.

    Matching ignores leading and trailing spaces and the ASCII case of emails. Blank values never
    match. The cluster id is the lowest customer id in the cluster.
    """
    email_key = F.translate(
        _trim_to_null("customer_email"), ascii_uppercase, ascii_lowercase
    )
    birthday_name_key = F.concat(
        F.col("customer_birthday"), F.lit(" "), _trim_to_null("customer_name")
    )
    edges = edges_from_shared_values(
        customers, "customer_id", [email_key, birthday_name_key]
    )
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "customer_id"
    )
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_assignments = join_aggregated(components, clusters, ["component"])
    return customers.join(cluster_assignments, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_fuzzy_matches(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same birthday and names within an edit distance of one."""
    addresses = customers.select("customer_id", "customer_address")
    same_address = F.coalesce(F.col("address_a") == F.col("address_b"), F.lit(False))
    return (
        within_one_edit(
            customers, "customer_id", "customer_name", block=["customer_birthday"]
        )
        .join(addresses.toDF("a", "address_a"), "a")
        .join(addresses.toDF("b", "address_b"), "b")
        .select(
            F.col("a").alias("customer_a"),
            F.col("b").alias("customer_b"),
            F.col("distance").alias("name_distance"),
            same_address.alias("same_address"),
        )
    )


def _trim_to_null(col_name: str) -> Column:
    return F.nullif(F.trim(col_name), F.lit(""))
