"""Customer identity resolution: connected components of shared contacts.

Two records are linked when they share a normalised email or phone. Records
and contact values are the two kinds of node of one link table, so a phone
shared by thousands of records costs one link each, never all their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


def contact_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, contact) pairs for usable emails and phone numbers."""
    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone_number"), r"[^0-9]", "")
    emails = customers.select(F.col("id").alias("customer_id"), F.concat(F.lit("e:"), email).alias("contact")) \
        .filter(email.isNotNull() & (email != ""))
    phones = customers.select(F.col("id").alias("customer_id"), F.concat(F.lit("p:"), phone).alias("contact")) \
        .filter(phone.isNotNull() & (phone != ""))
    return emails.unionByName(phones).filter(F.col("customer_id").isNotNull()).distinct()


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its component, binary order)
    and cluster_size, one row per customers row."""
    record = F.struct(F.lit(0).alias("kind"), F.col("customer_id").alias("id"))
    contact = F.struct(F.lit(1).alias("kind"), F.col("contact").alias("id"))  # sorts after every record
    found = connected_components(contact_edges(customers).select(record.alias("a"), contact.alias("b")))
    labels = found.filter("node.kind = 0").select(
        F.col("node.id").alias("customer_id"), F.col("component.id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    rows = customers.select(F.col("id").alias("customer_id"))
    return rows.join(labels, "customer_id", "left").join(sizes, "label", "left").select(
        "customer_id",
        F.coalesce(F.col("label"), F.col("customer_id")).alias("cluster_id"),
        F.coalesce(F.col("cluster_size"), F.lit(1)).cast("long").alias("cluster_size"),
    )
