"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learned from texts labelled toxic, one from texts labelled
ordinary. As in Kneser-Ney smoothing, a word counts by how many different
words it follows, so a passage copied a thousand times counts once, and an
absolute discount moves the weight of rare words to backoff counts that both
models share and that come from all documents. The score compares the two
log-likelihoods per word, over the most suspicious run of words: a few insults
in a long text would vanish in a mean over the whole of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import WordHashes

WORDS_ONLY = bytes(32 if i < 128 and not chr(i).isalnum() else ord(chr(i).lower()) if i < 128 else i
                   for i in range(256))
"""Byte table: ASCII letters in lower case, ASCII punctuation and controls as blanks."""


def plain_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORDS_ONLY).split() if text else []


@dataclass
class ToxicityModel:
    """Log-likelihood ratio per known word, the one of all other words, and the
    slope and intercept that turn the strongest run's mean ratio into a probability."""

    ratios: dict[bytes, float]
    other: float
    run: int
    slope: float = 1.0
    intercept: float = 0.0

    def strongest_run(self, text: str | None) -> float:
        """Highest mean ratio of ``run`` words in a row; of all words if there are fewer."""
        words = plain_words(text)
        if not words:
            return self.other
        get, other = self.ratios.get, self.other
        sums = np.cumsum(np.fromiter((get(w, other) for w in words), np.float64, len(words)))
        if len(words) <= self.run:
            return float(sums[-1] / len(words))
        sums = np.concatenate(([0.0], sums))
        return float((sums[self.run:] - sums[:-self.run]).max() / self.run)


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, max_rows_per_class: int = 5000,
                 discount: float = 8.0, run: int = 5) -> ToxicityModel:
    """Learn both models from ``labels`` (doc_id, toxic 0/1) and the texts of ``documents``.

    At most ``max_rows_per_class`` labelled rows of each class are used, chosen
    by a hash of their id; the shared backoff counts cover all documents. Rows
    with a NULL id, text or label teach nothing; a document labelled both ways
    counts as toxic. Without labelled rows of both classes every score is 0.5
    or the share of the one class.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    classes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    # Only ids with low hashes can be chosen. Leaving the others out first, with room to spare, keeps a
    # class from filling one task.
    bound = F.when(F.col("toxic") == 1, classes.get(1, 1)).otherwise(classes.get(0, 1))
    low = F.xxhash64("doc_id").cast("double") <= 2.0 * (max_rows_per_class + 1000) / bound * 2.0**64 - 2.0**63
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.where(low).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= max_rows_per_class).drop("rank"))
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    pairs = sample.select("toxic", "text").mapInPandas(_followed, "toxic int, word binary, previous long").distinct()
    per_word = pairs.groupBy("word").agg(*(F.sum((F.col("toxic") == c).cast("long")).alias(f"n{c}") for c in (0, 1)))
    frequent = F.greatest("n0", "n1") > discount
    counts = (per_word.groupBy(F.when(frequent, F.col("word")).alias("word"))
              .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas())
    listed = counts[counts.word.notna()].sort_values("word")
    vocabulary = [bytes(w) for w in listed.word]
    backoff = _document_shares(documents, vocabulary)

    likelihoods, left = [], []
    for c in ("n0", "n1"):
        total = max(float(counts[c].sum()), 1.0)
        kept = np.maximum(listed[c].to_numpy(float) - discount, 0) / total
        left.append(max(1 - kept.sum(), 1e-6))
        likelihoods.append(np.log(kept + left[-1] * backoff))
    model = ToxicityModel(dict(zip(vocabulary, (likelihoods[1] - likelihoods[0]).tolist(), strict=True)),
                          float(np.log(left[1] / left[0])), run)
    seen = sample.select("toxic", _strongest_run(model)("text").alias("x")).toPandas()
    model.slope, model.intercept = _logistic(seen.x.to_numpy(float), seen.toxic.to_numpy(float), classes)
    return model


def toxicity_score(model: ToxicityModel) -> Column:
    """Probability (0 to 1) that the text column's text is toxic; NULL and empty texts get
    that of a text without any known word."""
    x = _strongest_run(model)("text")
    return F.lit(1.0) / (1 + F.exp(-(x * model.slope + model.intercept)))


def _strongest_run(model: ToxicityModel):
    @F.pandas_udf("double")
    def strongest_run(texts: pd.Series) -> pd.Series:
        return texts.map(model.strongest_run).astype(float)

    return strongest_run


def _followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word with the hash of the word before it, once per class and batch."""
    hashes = WordHashes()
    for batch in batches:
        for toxic, texts in batch.groupby("toxic").text:
            found: set[tuple[bytes, int]] = set()
            for text in texts:
                words = plain_words(text)
                found.update(zip(words, [0, *hashes.of(words[:-1]).view(np.int64).tolist()], strict=False))
            yield pd.DataFrame({"toxic": toxic, "word": [w for w, _ in found], "previous": [p for _, p in found]})


def _document_shares(documents: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """How all documents' distinct words fall on each word of ``vocabulary``."""
    index = documents.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})
    size = len(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch.text:
                words = set(plain_words(text))
                here = [index.value[w] for w in words & index.value.keys()]
                counts[here] += 1
                counts[size] += len(words) - len(here)
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"word": at, "n": counts[at]})

    rows = (documents.select("text").where("text is not null").mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(size + 1, 0.5)
    counts[rows.word.to_numpy(np.int64)] += rows.n.to_numpy(float)
    return counts[:size] / counts.sum()


def _logistic(x: np.ndarray, y: np.ndarray, classes: dict[int, int]) -> tuple[float, float]:
    """Slope and intercept by Newton's method; rows weigh as their class does among all labels."""
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return 0.0, float(np.log(share / (1 - share)))
    weight = np.where(y == 1, classes[1] / (y == 1).sum(), classes[0] / (y == 0).sum())
    weight *= len(y) / weight.sum()
    a = np.column_stack((x, np.ones_like(x)))
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (weight * (y - p)) - 0.01 * beta
        curvature = (a * (weight * p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return float(max(beta[0], 0.0)), float(beta[1])
