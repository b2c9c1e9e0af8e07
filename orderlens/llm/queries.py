"""The operators applied to whole tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, piece, page or
neighbour, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (archive, filter_audit, language, mixing, near_vectors, neighbours, packing, quality, repeats,
                           secrets, similar, toxicity, vector_codes)
from orderlens.llm.text import in_fold
from orderlens.sources.tables import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of one fifth of them (``held_out``)."""
    documents, held_out = table(spark, root, "documents"), in_fold("doc_id", 5, 0)
    model = toxicity.fit_toxicity(documents, table(spark, root, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """A training mix as large as the corpus in which all sources weigh alike."""
    return mixing.mix_sources(table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens, with a checksum of each piece's tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"), rank_file(), length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without one quarter of them (``held_out``)."""
    documents, held_out = table(spark, root, "documents"), in_fold("doc_id", 4, 2)
    model = language.fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.predict_language(model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as WARC archives, then read every record back."""
    folder = fresh_dir(spark, "pages")
    index = archive.write_archives(table(spark, root, "pages"), folder)
    return archive.read_records(index, folder).drop("payload", "url")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    documents = table(spark, root, "documents")
    ratios = secrets.train_character_models(secrets.labelled_samples(documents))
    found = secrets.find_secrets(documents.select("doc_id", "text"), ratios)
    counts = [secrets.count_spans(F.col("base"), name).alias(f"n_{name}") for name in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secrets.describe_spans(F.col("base")), 256).alias("base_sha256"),
                        secrets.describe_spans(F.col("spans")).alias("spans"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, whether it is kept, and the first rule against it."""
    documents = table(spark, root, "documents")
    order = quality.order_rules(documents, quality.default_rules(quality.text_measures(F.col("text"))))
    rules = quality.default_rules()
    base = rules["few_words"] | rules["repeated_words"]
    return (quality.measure(documents.select("doc_id", "text")).drop("text")
            .withColumn("rejected_by", quality.rejecting_rule({name: rules[name] for name in order}))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by"))


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice in the corpus."""
    cut = repeats.remove_repeats(table(spark, root, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return similar.near_duplicates(table(spark, root, "documents"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = neighbours.usable_vectors(table(spark, root, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def audit_text_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from the documents, in every order of the five."""
    return filter_audit.audit_filters(table(spark, root, "documents"), table(spark, root, "labels"),
                                      fresh_dir(spark, "audit"))


def link_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every vector; one vector of each component is kept."""
    linked = near_vectors.near_vectors(table(spark, root, "embeddings"), fresh_dir(spark, "near-vectors"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of every vector, with the errors they leave."""
    return vector_codes.encode_vectors(table(spark, root, "embeddings"), fresh_dir(spark, "codes"))
