"""Near-duplicate vectors through balanced binary codes.

A rotation learned by iterative quantisation turns the signs of a vector's
coordinates into a code in which near vectors differ by few bits. The code is
cut into substrings, each with its own table; vectors that meet in a cell of
any table are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.vectors import finite_vectors

FOUND = "node long, n long, low long"


def fit_codes(vectors: np.ndarray, bits: int = 64, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and the projection whose signs are their codes.

    The projection takes the main directions, at most ``bits``, and rotates
    them until the vectors lie as close as possible to the corners of a cube.
    """
    mean = vectors.mean(0)
    axes = np.linalg.eigh(np.cov(vectors.T, ddof=0).reshape(len(mean), -1))[1][:, ::-1][:, :bits]
    projected = (vectors - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def cells_of(rotated: np.ndarray, tables: int, flips: int) -> np.ndarray:
    """Each vector's cells: its substring in every table, also with any of the ``flips`` least certain bits turned."""
    cells = []
    for table, block in enumerate(np.array_split(rotated, tables, axis=1)):
        powers = 1 << np.arange(block.shape[1], dtype=np.int64)
        found = ((block >= 0) @ powers)[:, None]
        for places in np.argsort(np.abs(block), axis=1, kind="stable")[:, :flips].T:
            found = np.hstack([found, found ^ powers[places][:, None]])
        cells.append(found * tables + table)
    return np.hstack(cells)


def near_vectors(embeddings: DataFrame, folder: str, *, cosine: float = 0.98, tables: int = 4, flips: int = 2,
                 sample: int = 4096, block: int = 1024) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``cosine``: vec_id, n_links, component_id.

    ``component_id`` is the smallest vec_id reachable by links. Every row of
    ``embeddings`` (vec_id, embedding, label) gives one row. Rows without an id
    or label, zero vectors, and vectors that are NULL, of unusual length or
    hold NULL or non-finite components have no links. Rows that are equal count
    as links of each other; vectors that share an id share their links.

    The codes are learned from at most ``sample`` vectors; all vectors are
    indexed. More ``tables`` or ``flips`` find more pairs and cost more. With
    64 bits the defaults find 99.99% of the pairs at a cosine of exactly 0.98.
    Equal vectors are compared once. Cells of more than ``block`` vectors are
    dealt into parts, and each two parts are compared in a task of their own.
    Working tables are stored below ``folder``.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"), "label")
    named = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
    (finite_vectors(named).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
     .write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    drawn = vectors.orderBy(F.xxhash64("embedding"), "node").limit(sample).select("embedding").collect()
    if not drawn:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    mean, projection = fit_codes(_units([r.embedding for r in drawn]))

    @F.pandas_udf("array<long>")
    def cells(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(cells_of((_units(embedding) - mean) @ projection, tables, flips)))

    placed = vectors.select("label", "node", F.explode(cells("embedding")).alias("cell"))
    # Most cells hold one vector: they are sorted out by their keys, before any vector is sent.
    crowds = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"),
                                                 F.count("*").alias("size")).where("size > 1")
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("other")
    dealt = (placed.join(crowds, ["label", "cell"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("label", "node", "cell", "own", F.least("own", other).alias("one"), F.greatest("own", other).alias("two")))

    key = ("label", "cell", "one", "two")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for members, borders in _whole_groups(batches, list(key)):
            units, part = _units(members.embedding), members.own.to_numpy()
            apart = (members.one != members.two).to_numpy()  # Vectors of one part meet in the task of that part.
            pairs = []
            for start, end in pairwise(borders):
                near = np.triu(units[start:end] @ units[start:end].T >= cosine, 1)
                if apart[start]:
                    near &= part[start:end, None] != part[start:end]
                pairs.append(np.nonzero(near) + np.array([[start]]))
            found = cells_of((units - mean) @ projection, tables, flips)
            a, b = _first_met(*np.hstack(pairs), found, members.cell.to_numpy()[:, None])
            yield _summed(members.node.to_numpy(), members.copies.to_numpy(), a, b)

    (dealt.join(vectors, ["label", "node"]).repartition(*key).sortWithinPartitions(*key)
     .mapInPandas(compare, FOUND).write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    linked = (vectors.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(roots, "node", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "node").alias("component_id")))
    return rows.join(linked, ["label", "embedding"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))


def _units(vectors: pd.Series | list) -> np.ndarray:
    """Vectors scaled to length one; scaling by the largest component first keeps their squares in range."""
    table = np.stack([np.asarray(v, float) for v in vectors])
    table /= np.abs(table).max(1, keepdims=True)
    return table / np.sqrt((table ** 2).sum(1, keepdims=True))


def _whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows in stretches that end where a group does, and where their groups begin and end."""
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        new = (rows[key] != rows[key].shift()).any(axis=1).to_numpy()
        borders = np.append(np.flatnonzero(new), len(rows))
        if batch is not None:
            rest, borders = rows.iloc[borders[-2]:].reset_index(drop=True), borders[:-1]
        if borders[-1]:
            yield rows.iloc[:borders[-1]], borders


def _first_met(a: np.ndarray, b: np.ndarray, cells: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose smallest common cell is their row's ``cell``, so that a pair that meets often is counted once."""
    belongs = (cells == cell).any(1)
    first = belongs[a] & belongs[b]
    left, right = np.where(cells < cell, cells, -1), np.where(cells < cell, cells, -2)
    for start in range(0, len(a), 50_000):
        some = slice(start, start + 50_000)
        first[some] &= ~(left[a[some], :, None] == right[b[some], None, :]).any((1, 2))
    return a[first], b[first]


def _summed(nodes: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The links of each node, and the smallest node that these links reach from it."""
    counts = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    low, before = nodes.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
    linked = counts > 0
    return pd.DataFrame({"node": nodes[linked], "n": counts[linked].astype(np.int64), "low": low[linked]})
