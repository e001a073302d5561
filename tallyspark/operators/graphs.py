"""Connected components and the two graphs built from claims.

Components are found by iterative minimum-label propagation with pointer
jumping: each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Each round is two equi-joins
and a grouped minimum (hub nodes are split by adaptive skew-join handling and
partial aggregation), and the labels are checkpointed to the shared
checkpoint folder so lineage stays one round long.  The loop ends when a
round changes no label, so the result is exact for any graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.hot_keys import join_per_key
from tallyspark.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node id."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    und = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = und.checkpoint()
    labels = (und.groupBy("a").agg(F.min("b").alias("_m"))
              .select(F.col("a").alias("node"), F.least("a", "_m").alias("label"))).checkpoint()
    while True:
        seen = (und.join(labels.withColumnRenamed("node", "b"), on="b", how="inner")
                .groupBy("a").agg(F.min("label").alias("_nb")))
        moved = (labels.join(seen.withColumnRenamed("a", "node"), on="node", how="left")
                 .select("node", F.least("label", F.coalesce("_nb", "label")).alias("label")))
        parent = moved.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        jumped = (moved.join(parent, on="label", how="left")
                  .select("node", F.least("label", F.coalesce("_up", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), on="node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def duplicate_claim_links(claims: DataFrame, max_days: int = 3) -> DataFrame:
    """Links between claim ids billing the same service within ``max_days``.

    Two claims are linked when they share patient, provider and charges and
    their service dates are at most ``max_days`` apart.  Linking each claim
    to its predecessor in date order within the same service key gives the
    same components as linking every such pair, without emitting all pairs.
    Dates are cut into blocks of a week, or of ``max_days`` if that is longer,
    so a heavily repeated service key is spread over many window partitions;
    the block boundary is bridged by linking each block's last claim to the
    next block's first.  Claims further apart than the next block are more
    than ``max_days`` apart.
    """
    key = ["patient_id", "provider_name", "charges_amount"]
    rows = (claims.where(F.col("claim_id").isNotNull() & F.col("date_of_service").isNotNull()
                         & F.col("patient_id").isNotNull() & F.col("provider_name").isNotNull()
                         & F.col("charges_amount").isNotNull())
            .select("claim_id", *key, "date_of_service").distinct()
            .withColumn("_day", F.datediff("date_of_service", F.lit("1970-01-01")))
            .withColumn("_block", F.floor(F.col("_day") / max(7, max_days))))
    block = key + ["_block"]
    w = Window.partitionBy(*block).orderBy("_day", "claim_id")
    inner = (rows.select("claim_id", "_day", F.lag("claim_id").over(w).alias("_prev"),
                         F.lag("_day").over(w).alias("_prev_day"))
             .where(F.col("_prev").isNotNull() & (F.col("_day") - F.col("_prev_day") <= max_days)
                    & (F.col("_prev") != F.col("claim_id")))
             .select(F.col("_prev").alias("src"), F.col("claim_id").alias("dst")))
    ends = rows.groupBy(*block).agg(
        F.min(F.struct("_day", "claim_id")).alias("_first"),
        F.max(F.struct("_day", "claim_id")).alias("_last"))
    nxt = ends.select(*key, (F.col("_block") - 1).alias("_block"), F.col("_first").alias("_next"))
    bridge = (ends.join(nxt, on=block, how="inner")
              .where((F.col("_next._day") - F.col("_last._day") <= max_days)
                     & (F.col("_next.claim_id") != F.col("_last.claim_id")))
              .select(F.col("_last.claim_id").alias("src"), F.col("_next.claim_id").alias("dst")))
    return inner.unionByName(bridge)


def duplicate_claim_groups(claims: DataFrame, max_days: int = 3) -> DataFrame:
    """Claim ids in linked groups of two or more, with group id and size."""
    comp = connected_components(duplicate_claim_links(claims, max_days))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (join_per_key(comp, sizes, "component")
            .select(F.col("node").alias("claim_id"), F.col("component").alias("group_id"),
                    "group_size"))


def provider_patient_components(claims: DataFrame) -> DataFrame:
    """Per provider: its cluster (smallest provider name) and the cluster's sizes.

    Provider nodes are tagged '0' and patient nodes '1' so the smallest node
    id of a cluster is its smallest provider name.
    """
    pairs = (claims.where(F.col("provider_name").isNotNull() & F.col("patient_id").isNotNull())
             .select(F.concat(F.lit("0"), "provider_name").alias("src"),
                     F.concat(F.lit("1"), "patient_id").alias("dst")).distinct())
    # Every provider is a node, also one seen only on rows without a patient.
    providers = (claims.where(F.col("provider_name").isNotNull())
                 .select(F.concat(F.lit("0"), "provider_name").alias("src")).distinct()
                 .select("src", F.col("src").alias("dst")))
    comp = connected_components(pairs.unionByName(providers))
    is_provider = F.col("node").startswith("0")
    sizes = comp.groupBy("component").agg(
        F.count(F.when(is_provider, F.lit(1))).alias("providers"),
        F.count(F.when(~is_provider, F.lit(1))).alias("patients"))
    return (join_per_key(comp.where(is_provider), sizes, "component")
            .select(F.expr("substring(node, 2)").alias("provider_name"),
                    F.expr("substring(component, 2)").alias("component"),
                    "providers", "patients"))
