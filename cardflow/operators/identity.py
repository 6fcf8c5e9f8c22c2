"""Customer identity clusters: SSNs that belong together.

Two SSNs are linked when they occur with the same card (in the customer file
or on a transaction) or, in the customer file, with the same e-mail address
(trimmed, case ignored).  Clusters are the connected components of these
links.

The graph is bipartite: SSNs on one side, link keys (cards and e-mails) on
the other.  Components come from min-label propagation, written as joins and
aggregates: every SSN starts with its own number as label, each key takes
the smallest label of its SSNs, each SSN the smallest label of its keys, and
this repeats until no label changes.  After each round every SSN also takes
the label of the SSN its label names (pointer jumping), which halves long
chains, so the rounds grow with the logarithm of the longest chain rather
than with its length.  Labels only ever decrease, so the loop ends.  Each round
is checkpointed to the shared checkpoint folder, which keeps the plan short
and lets a lost executor cost only the current round.  A key shared by very
many SSNs (a hot card) is a large group of a ``min`` aggregate, which
Spark combines map-side, and its links are spread over several tasks when
they meet the key labels (``cardflow.plans.skew.split_hot_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.plans.skew import split_hot_join
from cardflow.session import work_root


def identity_links(cardholders: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Distinct (SSN, KEY) links; KEY is ``card:<number>`` or ``email:<address>``."""
    card_links = (
        cardholders.select(F.col("SSN"), F.col("CREDIT_CARD_NO").alias("_V"))
        .unionByName(card_txns.select(F.col("CUST_SSN").alias("SSN"), F.col("CREDIT_CARD_NO").alias("_V")))
        .where(F.col("SSN").isNotNull() & F.col("_V").isNotNull())
        .select("SSN", F.concat(F.lit("card:"), F.col("_V")).alias("KEY"))
    )
    email = F.lower(F.trim(F.col("CUST_EMAIL")))
    email_links = cardholders.where(F.col("SSN").isNotNull() & email.isNotNull()).select(
        "SSN", F.concat(F.lit("email:"), email).alias("KEY")
    )
    return card_links.unionByName(email_links).distinct()


def identity_nodes(cardholders: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Every distinct non-NULL SSN of the customer file and of the transactions."""
    return (
        cardholders.select("SSN")
        .unionByName(card_txns.select(F.col("CUST_SSN").alias("SSN")))
        .where(F.col("SSN").isNotNull())
        .distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(SSN, CLUSTER_ID) with CLUSTER_ID the smallest SSN of each component."""
    work_root(nodes.sparkSession)  # makes sure a checkpoint folder is set
    labels = nodes.select("SSN", F.col("SSN").alias("LABEL")).checkpoint()
    links = links.checkpoint()
    while True:
        key_labels = links.join(labels, "SSN").groupBy("KEY").agg(F.min("LABEL").alias("KEY_LABEL"))
        offered = (
            split_hot_join(links, key_labels, "KEY", spread_by="SSN")
            .groupBy("SSN")
            .agg(F.min("KEY_LABEL").alias("OFFER"))
        )
        stepped = labels.join(offered, "SSN", "left").select(
            "SSN", F.col("LABEL").alias("_OLD"), F.least("LABEL", F.coalesce("OFFER", "LABEL")).alias("LABEL")
        )
        parents = stepped.select(F.col("SSN").alias("LABEL"), F.col("LABEL").alias("_PARENT_LABEL"))
        updated = (
            stepped.join(parents, "LABEL", "left")
            .select("SSN", "_OLD", F.least("LABEL", F.coalesce("_PARENT_LABEL", "LABEL")).alias("LABEL"))
            .withColumn("_CHANGED", F.col("LABEL") < F.col("_OLD"))
            .select("SSN", "LABEL", "_CHANGED")
            .checkpoint()
        )
        changed = updated.where(F.col("_CHANGED")).limit(1).count()
        labels = updated.select("SSN", "LABEL")
        if changed == 0:
            return labels.withColumnRenamed("LABEL", "CLUSTER_ID")


def customer_identity_clusters(cardholders: DataFrame, card_txns: DataFrame) -> DataFrame:
    """One row per SSN: its cluster (smallest SSN in it) and the cluster's size."""
    clusters = connected_components(identity_nodes(cardholders, card_txns), identity_links(cardholders, card_txns))
    sizes = clusters.groupBy("CLUSTER_ID").agg(F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    return clusters.join(sizes, "CLUSTER_ID").select("SSN", "CLUSTER_ID", "CLUSTER_SIZE")
