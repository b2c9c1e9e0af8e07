"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each with its own codebook; a vector's cell is
its pair of nearest centroids. A query walks the pairs in the order of their
summed distance, taken from a heap, until the cells seen hold enough vectors,
and the vectors of those cells are ranked by their exact distance. How many are
enough is measured: a few trial queries are first compared with all vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = "query_id long, vec_id long, score double"
MOST_CENTROIDS = 256
QUERIES_PER_TASK = 256


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding as doubles) rows that can be searched.

    NULL or empty vectors, zero vectors, vectors with a NULL, NaN or infinite
    component and rows without an id take no part, nor do vectors whose length
    differs from that of most.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x))
    good = (embeddings.select("vec_id", vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                   & F.exists("embedding", lambda x: x != 0)))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return good.where(F.size("embedding") == (usual[0].n if usual else 0)).distinct()


def fit_codebooks(vectors: np.ndarray, size: int, rounds: int = 12) -> list[np.ndarray]:
    """A k-means codebook of at most ``size`` centroids for each half of the vectors."""
    random, books = np.random.default_rng(3), []
    for half in np.array_split(vectors, 2, axis=1):
        centres = half[random.choice(len(half), min(size, len(half)), replace=False)]
        for _ in range(rounds):
            nearest = _squares(half, centres).argmin(1)
            counts = np.bincount(nearest, minlength=len(centres))
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, half)
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        books.append(centres)
    return books


def walk_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Occupied cells by growing summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are the query's distances to the two codebooks,
    ``sizes`` the vectors per pair of centroids.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    # Plain lists: the walk reads single numbers, which arrays are slow at.
    near, far, held_by = first[a].tolist(), second[b].tolist(), sizes[a][:, b].tolist()
    heap, found, held = [(near[0] + far[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if held_by[i][j]:
            found.append((i, j))
            held += held_by[i][j]
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return [int(a[i]) * len(far) + int(b[j]) for i, j in found]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 10, recall: float = 0.97,
                       centroids: int | None = None, sample: int = 20_000, trials: int = 200,
                       block: int = 8192) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query: query_id, rank, vec_id, score.

    Both inputs come from ``usable_vectors``. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller vec_id, and a query
    never finds its own id. All vectors are indexed. The codebooks are learned
    from at most ``sample`` of them; unless ``centroids`` is given, their size
    grows with the square root of the table, up to ``MOST_CENTROIDS``. A query
    looks at as many vectors as ``trials`` queries drawn from the table needed
    to find the share ``recall`` of their true neighbours, so it sees a smaller
    part of a denser table. Of equal vectors only the ``k + 1`` smallest ids are
    searched, since no others can be among the ``k`` nearest. Vectors are
    compared in blocks of about ``block`` with up to four times as many queries.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    if not drawn:
        return spark.createDataFrame([], result)
    size = centroids or min(MOST_CENTROIDS, math.ceil(1.5 * math.sqrt(vectors.count())))
    books = fit_codebooks(np.array([r.embedding for r in drawn]), size)
    width = len(books[1])

    def distances(embedding: pd.Series) -> list[np.ndarray]:
        halves = np.array_split(np.stack(embedding.to_numpy()), 2, axis=1)
        return [_squares(half, book) for half, book in zip(halves, books, strict=True)]

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        first, second = distances(embedding)
        return pd.Series(first.argmin(1) * width + second.argmin(1))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
               .select("vec_id", "embedding", cell_of("embedding").alias("cell")))
    sizes = np.zeros(len(books[0]) * width, np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]

    tried = pd.DataFrame([(r.vec_id, r.embedding) for r in drawn[:trials]], columns=["vec_id", "embedding"])
    neighbours = _true_neighbours(entries, tried, k)
    wanted = _vectors_to_see(neighbours, *distances(tried.embedding), sizes, recall)

    # Cells in a row share a block; one that is larger than a block is split into parts.
    blocks = (np.cumsum(sizes) - sizes) // block
    parts = np.maximum(-(-sizes // block), 1)
    asking = max(queries.count(), 1)
    query_parts = math.ceil(asking / (4 * block))

    @F.pandas_udf("block long, part long")
    def place(cell: pd.Series, hashed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"block": blocks[cell], "part": hashed.to_numpy() % parts[cell]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each block part that holds cells near the query, with those cells."""
        for batch in batches:
            rows = []
            for query, vector, a, b in zip(batch.vec_id, batch.embedding, *distances(batch.embedding), strict=True):
                cells = np.sort(walk_cells(a, b, sizes.reshape(-1, width), wanted))
                for near in np.split(cells, np.flatnonzero(np.diff(blocks[cells])) + 1):
                    rows += [(query, vector, near, blocks[near[0]], part) for part in range(parts[near].max())]
            yield pd.DataFrame(rows, columns=["query_id", "embedding", "cells", "block", "part"])

    dealt = (entries.withColumn("place", place("cell", F.xxhash64("vec_id")))
             .select("vec_id", "embedding", "cell", "place.*",
                     F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part")))
    asked = (queries.select("vec_id", "embedding").repartition(math.ceil(asking / QUERIES_PER_TASK), "vec_id")
             .mapInPandas(ask, "query_id long, embedding array<double>, cells array<int>, block long, part long")
             .withColumn("query_part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int")))

    def rank(asked: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(entries):
            entries = entries.sort_values("vec_id")
            ids, table, cells = entries.vec_id.to_numpy(), np.stack(entries.embedding.to_numpy()), entries.cell.to_numpy()
            for query, vector, near in zip(asked.query_id, asked.embedding, asked.cells, strict=True):
                seen = np.flatnonzero(np.isin(cells, near) & (ids != query))
                distance = np.sqrt(((table[seen] - vector) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")[:k]
                found += zip([query] * len(best), ids[seen[best]], distance[best], strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ("block", "part", "query_part")
    pairs = asked.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInPandas(rank, PAIR)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _true_neighbours(entries: DataFrame, tried: pd.DataFrame, k: int) -> pd.DataFrame:
    """The cells of the ``k`` nearest of all ``entries`` for each trial query: trial (its position), cell."""
    ids, points = tried.vec_id.to_numpy(), np.stack(tried.embedding.to_numpy())

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[pd.DataFrame] = []
        for batch in batches:
            squares = _squares(points, np.stack(batch.embedding.to_numpy()))
            squares[ids[:, None] == batch.vec_id.to_numpy()] = np.inf
            order = np.argsort(squares, axis=1)[:, :k]
            rows = pd.DataFrame({"trial": np.repeat(np.arange(len(ids)), order.shape[1]),
                                 "cell": batch.cell.to_numpy()[order.ravel()],
                                 "score": np.take_along_axis(squares, order, 1).ravel()})
            best = [pd.concat([*best, rows[rows.score < np.inf]]).sort_values("score").groupby("trial").head(k)]
        yield from best

    first = Window.partitionBy("trial").orderBy("score", "cell")
    return (entries.mapInPandas(nearest, "trial int, cell int, score double")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("trial", "cell").toPandas())


def _vectors_to_see(neighbours: pd.DataFrame, first: np.ndarray, second: np.ndarray, sizes: np.ndarray,
                    recall: float) -> int:
    """How many vectors a walk must see to meet the share ``recall`` of the trial queries' neighbours."""
    before = [0]
    for trial, cells in neighbours.groupby("trial").cell:
        order = np.argsort((first[trial][:, None] + second[trial]).ravel(), kind="stable")
        seen = np.empty_like(sizes)
        seen[order] = np.cumsum(sizes[order]) - sizes[order]
        before += seen[cells].tolist()
    return int(np.quantile(before, recall, method="higher")) + 1


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)
