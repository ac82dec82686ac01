"""Organisations linked through a shared tax identity or a shared owner.

Connected components by iterated minimum-label propagation over
(org, link value) memberships. A link value shared by many orgs is never
expanded into pairs: each round takes the minimum label per link value
(a partial aggregation, so one huge value costs one row per task) and
hands it back to its members. Each round's labels are written out, which
cuts the lineage, and rounds stop when no label changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.orgs import org_attributes
from ordermart.session import shared_scratch_dir


def memberships(orgs: DataFrame) -> DataFrame:
    """(org_id, link) rows: one per org and non-NULL shared value (identity or owner)."""
    attrs = org_attributes(orgs).select("org_id", "gstin_value", "owner_user_id")
    ident = attrs.filter(F.col("gstin_value").isNotNull()).select(
        "org_id", F.concat(F.lit("gstin:"), F.col("gstin_value")).alias("link"))
    owner = attrs.filter(F.col("owner_user_id").isNotNull()).select(
        "org_id", F.concat(F.lit("owner:"), F.col("owner_user_id")).alias("link"))
    return ident.unionByName(owner).distinct()


def linked_org_clusters(spark: SparkSession, orgs: DataFrame) -> DataFrame:
    """One row per org: cluster_id (smallest org_id of its component) and cluster_size.

    Rounds run until no label changes. Labels only decrease, so this always
    ends, after at most the component diameter plus one rounds.
    """
    scratch = f"{shared_scratch_dir(spark)}/org_clusters-{uuid.uuid4().hex}"
    members = memberships(orgs)
    members.write.mode("overwrite").parquet(f"{scratch}/members")
    members = spark.read.parquet(f"{scratch}/members")
    labels = orgs.select("org_id").distinct().withColumn("label", F.col("org_id"))
    rnd = 0
    while True:
        link_min = members.join(labels, "org_id").groupBy("link").agg(F.min("label").alias("__l"))
        offered = members.join(link_min, "link").groupBy("org_id").agg(F.min("__l").alias("__offer"))
        nxt = labels.join(offered, "org_id", "left").select(
            "org_id", F.least("label", F.coalesce("__offer", "label")).alias("label"),
            (F.coalesce(F.col("__offer") < F.col("label"), F.lit(False))).alias("__changed"))
        path = f"{scratch}/labels_{rnd}"
        nxt.write.mode("overwrite").parquet(path)
        nxt = spark.read.parquet(path)
        labels = nxt.select("org_id", "label")
        if nxt.filter("__changed").limit(1).count() == 0:
            break
        rnd += 1
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "org_id", F.col("label").alias("cluster_id"), "cluster_size")
