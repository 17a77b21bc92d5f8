"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    In every round each node joins the neighbour that comes first in a random order, and the links
    move along. That leaves a fraction of the nodes, so a long chain takes few rounds as well.
    Links to oneself and repeated or null links change nothing.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
            .where("a < b").distinct()

    links = staged(tidy(links.dropna()), "links")
    where, turn = None, 0
    while not links.isEmpty():
        def order(node: str, turn: int = turn):
            return F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("id"))

        both = links.select(F.col("a").alias("node"), order("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), order("a").alias("other")))
        joined = staged(both.groupBy("node").agg(F.min("other").alias("first")).select(
            "node", F.least("first", order("node")).id.alias("root")), "joined")
        if where is None:
            where = joined
        else:
            moved = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            where = staged(where.join(moved, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "where")
        a = joined.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = joined.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = staged(tidy(links.join(a, "a").join(b, "b").select(
            F.col("root_a").alias("a"), F.col("root_b").alias("b"))), "links")
        turn += 1
    if where is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = where.groupBy("root").agg(F.min("node").alias("component"))
    return where.join(smallest, "root").select("node", "component")
