"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import Staging


def connected_components(links: DataFrame, source: str, target: str) -> DataFrame:
    """node and component, the smallest node that can be reached, for every node that has a link.

    Each round gives every node the smallest label among its neighbours and then the label of that label, so the
    reach doubles and few rounds are needed even for long chains. Rounds end when no label changes. Links count both
    ways; links from or to NULL are left out. Both sides of each join are read from written tables, which lets Spark
    split a node or a component that holds a large part of all rows.
    """
    staging = Staging(links.sparkSession, "components")
    pairs = links.select(F.col(source).alias("node"), F.col(target).alias("next")).dropna().where("node != next")
    pairs = staging.write(pairs.union(pairs.select("next", "node")).distinct())
    labels = Staging(links.sparkSession, "labels")
    known = labels.write(pairs.groupBy("node").agg(F.least("node", F.min("next")).alias("component")))
    while True:
        near = pairs.join(known.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("component").alias("near"))
        hooked = labels.write(
            known.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        )
        roots = hooked.select(F.col("node").alias("component"), F.col("component").alias("root"))
        known = labels.write(hooked.join(roots, "component").select("node", F.col("root").alias("component"), "old"))
        if known.where("component != old").isEmpty():
            return known.select("node", "component")
        known = known.select("node", "component")
