"""Connected components of a graph whose edges lead to hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for ``edges`` of integer
    columns ``node`` and ``hub``. Hubs are nodes too.

    In each round every hub takes the smallest label around it, and every node the smallest label
    of its hubs, until no label changes. Labels are aggregated before they are shuffled, so a hub
    may have any number of nodes. Each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    both = edges.select("node", "hub").union(edges.select(F.col("hub").alias("node"), "hub")).distinct()
    labelled = both.withColumn("label", F.least("node", "hub")).checkpoint()
    while True:
        hubs = labelled.groupBy("hub").agg(F.min("label").alias("low"))
        nodes = labelled.join(hubs, "hub").groupBy("node").agg(F.min(F.least("low", "label")).alias("next"))
        new = labelled.join(nodes, "node").select(
            "node", "hub", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("moved")).checkpoint()
        labelled = new.drop("moved")
        if new.where("moved").isEmpty():
            return labelled.select("node", F.col("label").alias("component")).distinct()
