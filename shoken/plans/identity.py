"""Probable duplicate people among member records, linked by shared phone numbers or e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.functions.text import nfkc, trim_space
from shoken.operators.graph import connected_components
from shoken.sources.tables import Sources


def member_contacts(members: DataFrame, changes: DataFrame) -> DataFrame:
    """(member_id, contact) facts: normalized phones (10+ digits) and e-mails (with '@')."""
    images = changes.where(F.col("op").isin("insert", "update")).select("member_id", "phone", "email")
    rows = members.select("member_id", "phone", "email").unionByName(images)
    phone = F.regexp_replace(nfkc(F.col("phone")), r"[^0-9]", "")
    email = F.lower(trim_space(F.col("email")))
    phones = rows.select("member_id", F.concat(F.lit("tel:"), phone).alias("contact")).where(F.length(phone) >= 10)
    emails = rows.select("member_id", F.concat(F.lit("mail:"), email).alias("contact")).where(email.contains("@"))
    return phones.unionByName(emails).where(F.col("member_id").isNotNull()).distinct()


def duplicate_clusters(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Clusters of at least two member ids connected through shared contacts."""
    cc = connected_components(member_contacts(members, changes), entity="member_id", value="contact")
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = cc.join(sizes, "component").where(F.col("cluster_size") >= 2)
    return out.select("member_id", F.col("component").alias("cluster_id"), "cluster_size")


def member_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return duplicate_clusters(src.members, src.member_changes)
