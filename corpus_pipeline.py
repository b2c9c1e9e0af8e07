"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the tables, and returns documents with the
same columns; the last returns the pieces of the packed sequences. ``run``
applies them to the documents table, storing each step's result so that a lost
executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, packing, quality, secrets, similar
from orderlens.llm.queries import rank_file
from orderlens.sources.tables import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a quality rule rejects.

    The rules count words between blanks, so texts in scripts that write
    without blanks go too, as texts of few words.
    """
    rules = quality.default_rules(quality.text_measures(F.col("text")))
    return docs.where(quality.rejects_text(F.col("text"), quality.order_rules(docs, rules)).isNull())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, or without an id if none has one.

    Rows are told apart by id and text, so another text under the id of a copy stays.
    """
    row = F.xxhash64("doc_id", "text")
    groups = similar.near_duplicates(docs.select(row.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.select(row.alias("row"), "doc_id").distinct()
    kept = groups.join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    extra = groups.select("row").join(kept, "row", "left_anti").distinct().select(F.col("row").alias("_extra_row"))
    return docs.join(extra, row == F.col("_extra_row"), "left_anti").dropDuplicates(["doc_id", "text"])


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the secrets in the texts by a mark."""
    ratios = secrets.train_character_models(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs.select("text", F.struct("*").alias("row")), ratios)
    clean = found.select("row", secrets.redact(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until all sources weigh alike, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and lay them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, rank_file(), length=1024)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
