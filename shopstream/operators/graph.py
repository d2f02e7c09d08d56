"""Account rings: connected components of accounts linked through shared devices.

The graph is kept bipartite (account -- device edges) instead of materialising account pairs, so a
device used by many accounts adds one edge per account, not one per pair. Components are found by
alternating min-label propagation: every device takes the least label of its accounts, every
account the least label of its devices, and then the label of the account that its label names,
which lets labels travel ever longer ways along a chain. Each step is a few joins and a
mergeable ``min`` aggregate (a hot device is combined map-side), and labels are written to the
session's checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.config import materialize, remove_path


def account_labels(edges: DataFrame) -> DataFrame:
    """(account, component): the least account (as text) of each account's component.

    ``edges`` holds distinct (account, mid) pairs, and is read in every step. Each step's labels are written
    once to the checkpoint folder (a superseded step's folder is removed).
    """
    spark = edges.sparkSession
    labels, path = materialize(edges.groupBy("account").agg(F.min("account").alias("label")), "components/labels")
    while True:
        device = edges.join(labels, "account").groupBy("mid").agg(F.min("label").alias("dlabel"))
        near = edges.join(device, "mid").groupBy("account").agg(F.min("dlabel").alias("near"))
        named = labels.select(F.col("account").alias("near"), "label")
        new, new_path = materialize(near.join(named, "near").select("account", "label"), "components/labels")
        changed = (new.join(labels.withColumnRenamed("label", "old"), "account")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        remove_path(spark, path)
        labels, path = new, new_path
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def account_device_components(records: DataFrame) -> DataFrame:
    """One row per account: account, component, component_size, devices (of the component)."""
    edges, _ = materialize(records.where(F.col("uid").isNotNull())
                           .select(F.col("uid").alias("account"), "mid").distinct(), "components/edges")
    labels = account_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    devices = (edges.join(labels, "account").groupBy("component")
               .agg(F.count_distinct("mid").alias("devices")))
    return (labels.join(sizes, "component").join(devices, "component")
            .select("account", "component", "component_size", "devices"))
