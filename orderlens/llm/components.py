"""Connected components of a graph given by its links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, *, chunk_links: int = 250_000) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (a, b): node, root.

    The links are dealt into chunks of about ``chunk_links``, and each task
    links the nodes of its chunk straight to the smallest one they reach. A
    single chunk is then complete. Otherwise two steps alternate until nothing
    changes: every node's larger neighbours are linked to its smallest one,
    then its smaller neighbours are. Each step halves long chains, and only
    minima and links are shuffled. Links with a NULL end are ignored.
    """
    links = links.where("a <> b").select("a", "b")
    chunks = max(1, math.ceil(links.count() / chunk_links))
    edges = links.repartition(chunks).mapInPandas(_link_to_smallest, links.schema).checkpoint()
    before = None
    while chunks > 1:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(roots.select("root", "root")).distinct()


def _link_to_smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace links by one from each node to the smallest node that they connect it with."""
    above: dict = {}

    def top(node):
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.a, batch.b, strict=True):
            low, high = sorted((top(a), top(b)))
            if low != high:
                above[high] = low
    yield pd.DataFrame([(node, top(node)) for node in above], columns=["a", "b"])
