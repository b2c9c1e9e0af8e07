"""Counting hashed features of all texts without a row per feature."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES_PER_RANGE = 1_000_000


def frequent_features(documents: DataFrame, reader: Callable[[], Callable[[list[str]], list[np.ndarray]]], at_least: int,
                      per_character: float) -> DataFrame:
    """Hashed features that occur ``at_least`` times in all texts: feature, n.

    ``reader`` makes, once per task, a function from texts to their features
    (uint64). They are dealt to ranges by their first bits and shipped as
    packed arrays; the number of ranges follows from the amount of text and
    ``per_character``, so a range stays small at any scale. 32 bits are kept
    within a range; ``feature`` has the others cleared, and features that
    differ only in those count together.
    """
    size = documents.select(F.sum(F.length("text"))).first()[0] or 0
    bits = min(24, max(4, math.ceil(math.log2(max(size * per_character / FEATURES_PER_RANGE, 1)))))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = reader()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                found = read(batch.text[start:start + 1000].tolist())
                features = np.sort(np.concatenate([*found, np.empty(0, np.uint64)]))
                part = (features >> np.uint64(64 - bits)).astype(np.int64)
                ranges, first = np.unique(part, return_index=True)
                kept = (features >> np.uint64(32 - bits)).astype(np.uint32)
                yield pd.DataFrame({"part": ranges, "packed": [a.tobytes() for a in np.split(kept, first[1:])]
                                    if len(ranges) else []})

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, n = np.unique(np.frombuffer(b"".join(rows.packed), np.uint32), return_counts=True)
        often = n >= at_least
        whole = (np.uint64(key[0]) << np.uint64(64 - bits)) | (values[often].astype(np.uint64) << np.uint64(32 - bits))
        return pd.DataFrame({"feature": whole.view(np.int64), "n": n[often]})

    return (documents.select("text").where("text is not null").mapInPandas(pack, "part long, packed binary")
            .groupBy("part").applyInPandas(count, "feature long, n long"))
