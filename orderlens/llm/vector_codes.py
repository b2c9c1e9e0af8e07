"""Compressed codes of vectors: per part of a vector, the number of the nearest entry of a codebook.

Vectors are turned into integers, so codebooks and errors are exact and do not
depend on how the rows are spread. The nearest entry is looked up through a
grid: entries that can't be nearest to any point of a part's cell are ruled out
once for the cell, and only the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.vectors import finite_vectors

SUMS = "part int, entry int, place int, total long, n long"


class GridBook:
    """A codebook that remembers, for each cell of a grid it has met, the entries that can be nearest there."""

    def __init__(self, entries: np.ndarray, side: int, limit: int = 200_000):
        self.entries, self.side, self.limit = entries, side, limit
        self.cells: dict[bytes, np.ndarray] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry to each point; ties go to the lower number."""
        cells = points // self.side
        keys = [cell.tobytes() for cell in cells]
        unknown = {key: place for place, key in enumerate(keys) if key not in self.cells}
        if len(self.cells) + len(unknown) > self.limit:
            self.cells.clear()
            unknown = {key: place for place, key in enumerate(keys)}
        if unknown:
            open_entries = self._undominated(cells[list(unknown.values())])
            self.cells.update(zip(unknown, map(np.flatnonzero, open_entries), strict=True))
        found = [self.cells[key] for key in keys]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        entry, point = np.concatenate(found), np.repeat(np.arange(len(points)), counts)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
        starts = np.cumsum(counts) - counts
        least = np.minimum.reduceat(distance, starts)
        entry[distance > least[point]] = len(self.entries)
        return np.minimum.reduceat(entry, starts), least

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, the entries whose smallest distance to its box is at most the smallest of all largest distances."""
        least, most = (np.zeros((len(cells), len(self.entries)), np.int64) for _ in range(2))
        for places, column in zip(cells.T, self.entries.T, strict=True):
            values, which = np.unique(places, return_inverse=True)
            low = values[:, None] * self.side
            high = low + self.side - 1
            least += (np.maximum(np.maximum(low - column, column - high), 0) ** 2)[which]
            most += (np.maximum(np.abs(low - column), np.abs(high - column)) ** 2)[which]
        return least <= most.min(1, keepdims=True)


def encode_vectors(embeddings: DataFrame, folder: str, *, parts: int = 4, entries: int = 256, rounds: int = 4,
                   scale: int = 1024, side: int = 64) -> DataFrame:
    """Code each vector of ``embeddings`` (vec_id, embedding, label) with codebooks learned from all of them.

    Components are multiplied by ``scale`` and rounded down. A vector is cut
    into ``parts`` of equal length (the first ones longer by one if need be).
    Each part's codebook starts as the parts of the ``entries`` smallest ids,
    and ``rounds`` times moves each entry to the mean, rounded down, of the
    parts nearest to it; unused entries stay.

    Returns vec_id, ``code`` (two or more hex digits per part), ``error`` (the
    squared distances, summed), ``label_error`` (errors summed over equal
    labels, NULL being one) and ``codebooks_sha256``. Vectors that are NULL, of
    unusual length, hold NULL or non-finite components or ones of 131,072 or
    more in size, whose squares would not fit, are left out. Rows without an id
    start no entry, unless ids run out. Repeated rows count each time. ``side``,
    the width of a grid cell, changes the speed only. The codes are stored below ``folder``.
    """
    spark = embeddings.sparkSession
    vectors = finite_vectors(embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label"),
                             below=2.0 ** 17)

    def cut(vectors: pd.Series | list) -> list[np.ndarray]:
        table = np.floor(np.stack([np.asarray(v, float) for v in vectors]) * scale).astype(np.int64)
        return np.array_split(table, parts, axis=1)

    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return vectors.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")),
                              F.lit("").alias("codebooks_sha256"))
    books = cut([r.embedding for r in first])
    for _ in range(rounds):
        moved = vectors.select("embedding").mapInPandas(_part_sums(books, cut, side), SUMS)
        for row in moved.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            books[row.part][row.entry, row.place] = row.total // row.n
    numbers = (str(x) for book in books for x in book.ravel())
    digest, digits = hashlib.sha256(",".join(numbers).encode()).hexdigest(), max(2, len(f"{entries - 1:x}"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids = [GridBook(book, side) for book in books]
        for batch in _small(batches):
            found = [grid.nearest(points) for grid, points in zip(grids, cut(batch.embedding), strict=True)]
            code = ["".join(f"{n:0{digits}x}" for n in numbers) for numbers in zip(*(f[0] for f in found), strict=True)]
            yield batch.drop(columns="embedding").assign(code=code, error=sum(f[1] for f in found))

    kept = vectors.select(F.col("vec_id").cast("string").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    kept.mapInPandas(encode, "vec_id string, label string, code string, error long").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("vec_id").cast(embeddings.schema["vec_id"].dataType).alias("vec_id"), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def _small(batches: Iterator[pd.DataFrame], rows: int = 1024) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def _part_sums(books: list[np.ndarray], cut, side: int):
    """Sums and counts of the parts nearest to each entry, one set of rows per task."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids = [GridBook(book, side) for book in books]
        sums, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
        for batch in _small(batches):
            for grid, points, total, n in zip(grids, cut(batch.embedding), sums, counts, strict=True):
                entry = grid.nearest(points)[0]
                np.add.at(total, entry, points)
                np.add.at(n, entry, 1)
        for part, (total, n) in enumerate(zip(sums, counts, strict=True)):
            entry, place = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
            yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total[entry, place], "n": n[entry]})

    return add_up
