"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id``: the smallest id that each linked id can reach.

    ``links`` has ``a, b``.  Each round takes the smallest label among an id's
    neighbours and then the label of that label, so long chains shorten by half.
    Every round is a written table, and only a count comes back from it.
    """
    both = staged(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component_id")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component_id").alias("near")))
        lower = staged(labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.least("component_id", "near").alias("component_id"), F.col("component_id").alias("was")), "labels")
        jump = lower.select(F.col("id").alias("via"), F.col("component_id").alias("far"))
        labels = staged(lower.join(jump, F.col("component_id") == F.col("via")).select(
            "id", F.least("component_id", "far").alias("component_id"), "was"), "labels")
        if labels.where("component_id <> was").isEmpty():
            return labels.select("id", "component_id")
        labels = labels.select("id", "component_id")
