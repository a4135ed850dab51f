"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (columns ``a`` and ``b``, non-null longs).

    Returns ``node`` and ``component``. Each round passes labels along edges, hands what a node heard to
    its current label, and follows labels one step further, so long chains close in few rounds. Each
    round's labels are written to the shared folder, from where a lost task resumes.
    """
    both = cut_lineage(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")))
    while True:
        heard = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("news"))
                 .join(labels, F.col("a") == F.col("node")))
        news = heard.select("node", "news").unionByName(heard.select(F.col("component").alias("node"), "news")) \
            .groupBy("node").agg(F.min("news").alias("news"))
        better = labels.join(news, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "news").alias("next"))
        ahead = labels.select(F.col("node").alias("of"), F.col("component").alias("beyond"))
        labels = cut_lineage(better.join(ahead, F.col("next") == F.col("of"))
                             .select("node", F.least("next", "beyond").alias("component"), "old"))
        moved = labels.where("component <> old").limit(1).count()
        labels = labels.drop("old")
        if not moved:
            return labels
