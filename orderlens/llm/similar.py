"""Near-duplicate texts by a grouped prefix join on word shingles.

Texts are sets of five-word shingles. Two sets can only reach the wanted
Jaccard similarity if they share a shingle among the first few of each, in any
fixed order; putting widespread shingles last keeps common passages out of
those prefixes. Texts with the same prefix and size form one group, so copies
cross the join once. Groups that share a prefix shingle are expanded to their
distinct sets. A pair of sets is first held against the largest difference it
may have, using a small bitmap of each set, and what is left is verified on the
sets themselves.

Pairs are not listed within large groups. Each shingle's sets are first
compared with one of them, then, only where they still lie in different
components, with growing numbers of others, until every pair that could add a
link has been looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.counting import frequent_features
from orderlens.llm.text import PrefixHashes, scramble, word_hashes
from orderlens.sources.tables import fresh_dir, small_batches

class Shingles:
    """Sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run."""

    def __init__(self, width: int):
        self.width, self.hashes = width, PrefixHashes()

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        part: list[bytes] = []
        size = 0
        for text in texts:
            part.append((text or "").encode("utf-8", "replace").lower())
            size += len(part[-1])
            if size > 1 << 17:
                out += self._read(part)
                part, size = [], 0
        return out + self._read(part)

    def _read(self, texts: list[bytes]) -> list[np.ndarray]:
        words, first = word_hashes(texts, self.hashes)
        runs = np.full(max(len(words) - self.width + 1, 0), self.width, np.uint64)
        for i in range(self.width):
            runs = scramble(runs) + words[i:len(runs) + i]
        runs = scramble(runs)
        return [self._distinct(runs, words, a, b) for a, b in zip(first, first[1:], strict=False)]

    def _distinct(self, runs: np.ndarray, words: np.ndarray, first: int, end: int) -> np.ndarray:
        if end - first >= self.width:
            found = np.sort(runs[first:end - self.width + 1])
            return found[np.concatenate(([True], found[1:] != found[:-1]))]
        run = np.full(1, end - first, np.uint64)
        for word in words[first:end]:
            run = scramble(run) + word
        return scramble(run)[:end - first]


def near_duplicates(documents: DataFrame, *, percent: int = 75, width: int = 5, common: int = 32,
                    most_common: int = 1 << 18) -> DataFrame:
    """One row per document with its number of shingles and its component.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached over links; two texts are linked if their shingle sets have a
    Jaccard similarity of at least ``percent`` / 100. Words are cut at ASCII
    white space and A-Z read as a-z. Texts without words (and NULL) have an
    empty set and no links. Rows repeated under one doc_id keep one row each;
    rows without a doc_id take part, and get the component of their partners.

    ``common`` and ``most_common`` only shape the shingle order: up to
    ``most_common`` shingles that occur in ``common`` texts come last.
    """
    # All Python steps run in here: the frame that is returned only joins stored rows.
    with small_batches(documents.sparkSession):
        return _components(documents.select("doc_id", "text"), percent, width, common, most_common)


def _components(documents: DataFrame, percent: int, width: int, common: int, most_common: int) -> DataFrame:
    spark = documents.sparkSession
    folder = fresh_dir(spark, "similar")

    frequent = (frequent_features(documents, lambda: Shingles(width), common, 0.14)
                .orderBy(F.desc("n"), "feature").limit(most_common).toArrow())
    features = frequent["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    features, counts = features[order], frequent["n"].to_numpy()[order]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, seen = Shingles(width), set()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, rows = batch.iloc[start:start + 1000], []
                for doc_id, found in zip(part.doc_id, read(part.text.tolist()), strict=True):
                    prefix = _prefix(found, percent, features, counts)
                    group = xxhash.xxh3_64_intdigest(prefix.tobytes(), len(found)) - (1 << 63)
                    # A group's prefix is needed once; copies within a task leave it out.
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), group,
                                 [] if group in seen else prefix.view(np.int64), _parities(found)))
                    seen.add(group)
                yield pd.DataFrame(rows, columns=["doc_id", "n", "set_id", "group_id", "prefix", "bits"]).astype(
                    {"doc_id": "Int64"})

    documents.mapInPandas(describe, "doc_id long, n long, set_id binary, group_id long, prefix array<long>, bits binary") \
        .write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    (described.where("n > 0").groupBy("set_id")
     .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("group_id").alias("group_id"),
          F.first("bits").alias("bits")).write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    postings = (described.where("n > 0").select(F.posexplode("prefix").alias("spot", "shingle"), "group_id")
                .select("shingle", "group_id", "spot").repartition("shingle").sortWithinPartitions("shingle", "group_id"))
    shared = postings.mapInPandas(_shared_shingles, "shingle long, group_id long, spot long")
    own = sets.select("group_id").distinct().select(F.col("group_id").alias("shingle"), "group_id", F.lit(0).alias("spot"))
    # Of two similar sets that first meet in this shingle, the smaller one has it early: only such sets lead comparisons.
    leads = (100 + percent) * (F.col("n") - F.col("spot")) >= 2 * percent * F.col("n")
    bucket = Window.partitionBy("shingle")
    place = bucket.orderBy(F.desc("leads"), "set_id")
    (shared.union(own).join(sets.select("group_id", "set_id", "n"), "group_id").groupBy("shingle", "set_id", "n").agg(F.min("spot").alias("spot"))
     .withColumn("leads", leads).withColumn("place", F.row_number().over(place))
     .withColumn("last", F.least(F.sum(F.col("leads").cast("long")).over(bucket), F.count("*").over(bucket) - 1))
     .where("last > 0").write.parquet(f"{folder}/buckets"))
    buckets = spark.read.parquet(f"{folder}/buckets")

    links = spark.createDataFrame([], "a binary, b binary")
    roots = spark.createDataFrame([], "node binary, root binary")
    done, step = 0, 1
    while True:
        rows = (buckets.where(F.col("last") > done).join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("root", F.coalesce("root", "set_id"))
                .withColumn("low", F.min("root").over(bucket)).withColumn("high", F.max("root").over(bucket))
                .where("low <> high").select("shingle", "set_id", "n", "spot", "place", "last", "root"))
        rows.write.parquet(f"{folder}/open-{done}")
        rows = spark.read.parquet(f"{folder}/open-{done}")
        if rows.isEmpty():
            break
        first = rows.where(F.col("place").between(done + 1, F.least(F.lit(done + step), "last"))).select(
            "shingle", *(F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "spot", "place", "root")))
        # If a pair's first common shingle is this one, it shares no more than what follows in each set.
        most = F.least(F.col("n") - F.col("spot"), F.col("n_a") - F.col("spot_a"))
        pairs = (rows.join(first, "shingle")
                 .where((F.col("place") > F.col("place_a")) & (F.col("root") != F.col("root_a"))
                        & (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a"))
                        & ((100 + percent) * most >= percent * (F.col("n") + F.col("n_a"))))
                 .select(F.col("set_id_a").alias("a"), F.col("set_id").alias("b")).distinct())
        bits = [sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))
                for c in "ab"]
        (pairs.join(bits[0], "a").join(bits[1], "b").where(_near(percent)("n_a", "bits_a", "n_b", "bits_b"))
         .select("a", "b").write.parquet(f"{folder}/near-{done}"))
        near = spark.read.parquet(f"{folder}/near-{done}")
        if not near.isEmpty():
            members = _read_sets(documents, sets, near.select(F.explode(F.array("a", "b")).alias("set_id")), width)
            members.write.parquet(f"{folder}/members-{done}")
            members = spark.read.parquet(f"{folder}/members-{done}")
            (near.join(members.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
             .join(members.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
             .where(_alike(percent)("x", "y")).select("a", "b").write.parquet(f"{folder}/links-{done}"))
            links = links.union(spark.read.parquet(f"{folder}/links-{done}"))
            roots = connected_components(links)
        done, step = done + step, step * 8

    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = placed.join(smallest, "root").select("set_id", "component_id")
    return (described.select("doc_id", "n", "set_id").join(components, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _prefix(found: np.ndarray, percent: int, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles of which similar sets must share one: rare ones first, then by hash."""
    length = len(found) - (percent * len(found) + 99) // 100 + 1 if len(found) else 0
    if len(features) and len(found):
        # ``features`` have their low bits cleared: the last one not above a shingle is the only one it can be.
        at = np.searchsorted(features, found, side="right") - 1
        known = (at >= 0) & (found - features[at] < np.uint64(1 << 28))
        if known.any():
            return found[np.lexsort((found, np.where(known, counts[at], 0)))[:length]]
    return found[:length]


def _shared_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by shingle and group, the groups of every shingle that has several.

    Near-copies share hundreds of shingles. Shingles with the same groups are
    given the same name, so that one of them stands for all, with the earliest
    ``spot`` that any of them has in each group's prefix; only a shingle whose
    rows may cross from one batch to the next keeps its own name and spots.
    """
    last, sent = np.empty((0, 3), np.int64), False  # the latest distinct row, and whether it has been sent
    for batch in batches:
        rows = np.concatenate([last, batch[["shingle", "group_id", "spot"]].to_numpy(np.int64)])
        rows = rows[np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(1)))[:len(rows)]]
        if not len(rows):
            continue
        begins = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
        sizes = np.diff(begins, append=len(rows))
        names = np.add.reduceat(scramble(rows[:, 1].astype(np.uint64)), begins).astype(np.int64)
        for edge in {0, len(begins) - 1}:
            names[edge] = rows[begins[edge], 0]
        kept = np.zeros(len(begins), bool)
        kept[np.unique(names, return_index=True)[1]] = True
        name, wanted = np.repeat(names, sizes), sizes > 1
        order = np.lexsort((rows[:, 2], rows[:, 1], name))
        same = np.concatenate(([False], (name[order][1:] == name[order][:-1]) & (rows[order][1:, 1] == rows[order][:-1, 1])))
        spots = np.empty(len(rows), np.int64)
        spots[order] = rows[order, 2][~same][np.cumsum(~same) - 1]
        out = np.repeat(wanted & kept, sizes)
        if len(last) and sent:
            out[0] = False
        sent = bool(wanted[-1]) or (sent and len(rows) == 1)
        last = rows[-1:]
        yield pd.DataFrame({"shingle": name[out], "group_id": rows[out, 1], "spot": spots[out]})


def _read_sets(documents: DataFrame, sets: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """Shingles of the ``chosen`` sets, read again from one text each."""
    wanted = sets.join(chosen.distinct(), "set_id", "left_semi").select("doc_id", "set_id")
    slots = 1 << 22
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")
    marked = np.zeros(slots, bool)
    marked[wanted.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(width)
        for batch in batches:
            found = [x.tobytes() for x in shingles(batch.text[marked[batch.slot.to_numpy()]].tolist())]
            yield pd.DataFrame({"set_id": [xxhash.xxh3_128_digest(data) for data in found], "shingles": found})

    # The marks, of fixed size, keep most other texts from being read and sent; the join decides.
    return (documents.select("text", slot.alias("slot")).mapInPandas(read, "set_id binary, shingles binary")
            .join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))


def _parities(found: np.ndarray) -> bytes:
    """For each slot of a bitmap, whether an odd number of shingles falls into it."""
    slots = 1 << max(10, (2 * len(found)).bit_length())
    counts = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _near(percent: int):
    """False for pairs of sets that differ in too many shingles.

    A shingle that only one set has changes one slot, so the slots that differ
    are never more than the shingles that do. Folding a bitmap in half keeps
    this true, which makes those of different size comparable.
    """
    @F.pandas_udf("boolean")
    def near(n_a: pd.Series, bits_a: pd.Series, n_b: pd.Series, bits_b: pd.Series) -> pd.Series:
        out = []
        for n, a, b in zip(n_a + n_b, bits_a, bits_b, strict=True):
            a, b = (np.frombuffer(x, np.uint64) for x in (a, b))
            while len(a) > len(b):
                a = a[:len(a) // 2] ^ a[len(a) // 2:]
            while len(b) > len(a):
                b = b[:len(b) // 2] ^ b[len(b) // 2:]
            out.append(int(np.bitwise_count(a ^ b).sum()) * (100 + percent) <= (100 - percent) * n)
        return pd.Series(out, dtype=bool)

    return near


def _alike(percent: int):
    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(x, y, strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    return alike
