"""How text filters interact: what each one removes in every order in which they can run.

Words are encoded with a dictionary of the whole corpus and stored as a sparse
document-term matrix in compressed rows, one shard per stretch of documents.
Its row sums are the documents' word counts and its nonzero entries their
distinct words. The other filters look at characters and at copies. The audit
then needs only how many documents fail which set of filters.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

FILTERS = {
    "A": "under 100 words",
    "B": "under 80% distinct words",
    "C": "over 10% capital letters",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a smaller id",
}
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

SHARD = ("shard long, doc_id array<string>, lang array<string>, digest array<binary>, capitals array<boolean>, "
         "symbols array<boolean>, starts array<int>, entries array<int>, counts array<int>, words array<binary>")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def term_matrix(documents: DataFrame, folder: str, *, shard_entries: int = 1_000_000, buckets: int = 4096) -> DataFrame:
    """Store the document-term matrix of ``documents`` (doc_id, text, lang) below ``folder`` and return its shards.

    Each row of ``<folder>/shards`` holds about ``shard_entries`` nonzero
    entries and at least one document. ``starts`` says where each document's
    entries begin, and where the last one's end; ``entries`` are column numbers
    within the shard, and ``counts`` how often the document has the word.
    ``<folder>/dictionary`` (word, term, shard, place) numbers the words of the
    whole corpus and gives the ``term`` behind each shard's columns, so shards
    need not be written again once all words are known. It is built in
    ``buckets`` ranges of hashes.

    Words are split at ASCII white space and differ by case; a NULL text has
    none. Beside its entries a shard keeps its documents' ids, languages and
    the marks that need the text.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(partial(_cut_shards, size=shard_entries), SHARD).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    words = (shards.select("shard", F.posexplode("words").alias("place", "word"))
             .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
             # Hashes sort faster than words. They are made again behind the shuffle, so they need not be sent.
             .repartition("bucket").withColumn("hash", F.xxhash64("word")))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("hash", "word")).cast("long")
    (words.select("word", ((rank - 1) * buckets + F.col("bucket")).alias("term"), "shard", "place")
     .write.parquet(f"{folder}/dictionary"))
    return shards


def _cut_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Count the words of each document, stretch by stretch, until a shard has ``size`` entries."""
    parts, room = [], size
    for batch in batches:
        words, start = pc.ascii_split_whitespace(batch["text"]), 0
        ends = words.offsets.to_numpy()
        while start < len(batch):
            # All documents whose words are sure to fit, or else the next one.
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + room, "right")) - 1)
            parts.append((_mark_texts(batch[start:stop]), *_count_words(words[start:stop])))
            start, room = stop, room - len(parts[-1][2])
            if room <= 0:
                yield _join_parts(parts)
                parts, room = [], size
    if parts:
        yield _join_parts(parts)


def _mark_texts(batch: pa.RecordBatch) -> pa.Table:
    """The documents' ids and languages, and the marks that need the text."""
    marks = []
    for text, length in zip(batch["text"].cast(pa.binary()).to_pylist(), pc.utf8_length(batch["text"]).to_pylist(),
                            strict=True):
        capitals = 100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * length
        marks.append((hashlib.sha256(text).digest(), capitals, len(text.translate(None, SYMBOLS)) < len(text)))
    return pa.table([batch["doc_id"], batch["lang"], *map(pa.array, zip(*marks, strict=True))],
                    ["doc_id", "lang", "digest", "capitals", "symbols"])


def _count_words(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Number of entries of each text, the entries' columns and counts, and the columns' words."""
    words, rows = texts.flatten(), pc.list_parent_indices(texts)
    filled = pc.greater(pc.binary_length(words), 0)  # White space at either end of a text leaves an empty word.
    words, rows = words.filter(filled).dictionary_encode(), rows.filter(filled).to_numpy()
    entries, counts = np.unique(rows << 32 | words.indices.to_numpy(), return_counts=True)
    return np.bincount(entries >> 32, minlength=len(texts)), entries & 0xFFFFFFFF, counts, words.dictionary


def _join_parts(parts: list[tuple]) -> pa.RecordBatch:
    """One shard of all stretches counted for it, with one column for each word."""
    marks, sizes, entries, counts, words = zip(*parts, strict=True)
    documents, columns = pa.concat_tables(marks).combine_chunks(), pa.chunked_array(words).dictionary_encode()
    entries = [c.indices.to_numpy()[e] for c, e in zip(columns.chunks, entries, strict=True)]
    arrays = [*(column.chunk(0) for column in documents.columns),
              pa.array(np.cumsum([0, *np.concatenate(sizes)]), pa.int32()), pa.array(np.concatenate(entries), pa.int32()),
              pa.array(np.concatenate(counts), pa.int32()), columns.chunk(0).dictionary.cast(pa.binary())]
    row = [pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array) for array in arrays]
    return pa.record_batch([pa.array([uuid.uuid4().int >> 65]), *row], [c.split()[0] for c in SHARD.split(", ")])


@F.pandas_udf(ArrayType(LongType()))
def _row_sums(starts: pd.Series, counts: pd.Series) -> pd.Series:
    """Sum of the counts of each row of a shard."""
    sums = (np.concatenate([[0], np.cumsum(c, dtype=np.int64)]) for c in counts)
    return pd.Series([np.diff(s[first]) for s, first in zip(sums, starts, strict=True)])


def failed_filters(matrix: DataFrame, folder: str) -> DataFrame:
    """Which of ``FILTERS`` each document of a term matrix fails: doc_id, lang and a boolean column per filter.

    A text repeats another if a smaller id has the same text, so equal rows
    with equal ids don't repeat each other, and a document without an id
    repeats nothing. The documents' measures are stored below ``folder``.
    """
    n_distinct = F.transform("doc_id", lambda _, i: F.get("starts", i + 1) - F.get("starts", i))
    (matrix.select(F.inline(F.arrays_zip(
        F.col("doc_id").cast("array<long>").alias("doc_id"), "lang", "digest", "capitals", "symbols",
        n_distinct.alias("n_distinct"), _row_sums("starts", "counts").alias("n_words"))))
     .write.parquet(f"{folder}/rows"))
    rows = matrix.sparkSession.read.parquet(f"{folder}/rows")
    # One row per text and id meets the documents, so a text that many share is dealt out by their ids.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "lang", (F.col("n_words") < 100).alias("A"), (100 * F.col("n_distinct") < 80 * F.col("n_words")).alias("B"),
        F.col("capitals").alias("C"), F.col("symbols").alias("D"), (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def audit_filters(documents: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Run ``FILTERS`` over ``documents`` in every order and report each step, per language.

    ``labels`` (doc_id, quality, toxic) marks good and toxic documents; of
    several rows for an id, one with the mark is enough. Documents without a
    language form the part ''. One row per part, order and step: documents
    ``kept`` after the step, ``removed`` in it, ``redundant`` (fail its filter,
    but are gone), ``unique_fails`` (fail only its filter), good and toxic ones
    removed, and ``shapley``, what its filter removes over all orders. An empty
    table gives no rows. Working tables are stored below ``folder``.
    """
    failed = failed_filters(term_matrix(documents, folder), folder)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    mask = sum((F.col(name).cast("int") * (1 << bit) for bit, name in enumerate(FILTERS)), F.lit(0))
    cells = (failed.join(marks, "doc_id", "left").groupBy(F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"))
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return cells.groupBy("part").applyInPandas(_play_orders, AUDIT)


def _play_orders(cells: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its documents counted by the set of filters they fail."""
    mask, n, good, toxic = (cells[c].to_numpy() for c in ("mask", "n", "good", "toxic"))
    fails = {name: (mask >> bit) & 1 == 1 for bit, name in enumerate(FILTERS)}
    n_failed = sum(f.astype(int) for f in fails.values())
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    first = factorial(len(FILTERS)) // np.maximum(n_failed, 1)
    shapley = {name: (n * first)[f].sum() for name, f in fails.items()}
    rows = []
    for order in permutations(FILTERS):
        left = np.ones(len(mask), bool)
        for step, name in enumerate(order, 1):
            fail = fails[name]
            gone = left & fail
            redundant = n[fail & ~left].sum()
            left = left & ~fail
            rows.append((cells.part.iloc[0], "".join(order), step, n[left].sum(), n[gone].sum(), redundant,
                         n[fail & (n_failed == 1)].sum(), good[gone].sum(), toxic[gone].sum(), shapley[name]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])
