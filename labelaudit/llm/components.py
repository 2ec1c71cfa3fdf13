"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.llm.storage import saved


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; ``component``
    is the smallest node reachable.

    Every turn gives each node the smallest of itself and its neighbours, then
    replaces both ends of every link by that choice and drops links that became
    loops. Each turn at least halves the nodes that still have links. The
    smallest neighbour is a combinable minimum, so a node with very many links
    is no oversized group; the tables of a turn are written to ``folder``.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), folder, "links-0")
    labels = None
    turn = 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
        chosen = saved(chosen, folder, f"chosen-{turn}")
        if labels is None:
            labels = chosen
        else:
            labels = labels.join(
                chosen.select(F.col("node").alias("component"), F.col("component").alias("next")), "component", "left"
            ).select("node", F.coalesce("next", "component").alias("component"))
            labels = saved(labels, folder, f"labels-{turn}")
        to_a = chosen.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        to_b = chosen.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        links = (
            links.join(to_a, "a")
            .join(to_b, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
        turn += 1
        links = saved(links, folder, f"links-{turn}")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
