"""Language identification by compression.

A text compresses best after text of its own language. Every language gets a
zstandard dictionary that is simply sample text (raw content); a text is
compressed with each, and the language with the smallest result wins. Where
the runner-up is nearly as small the choice is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Long texts are compressed in pieces of this size: within one, most matches are with the dictionary, not the text itself.
PIECE = 1 << 15


@dataclass
class LanguageModel:
    """Sample text per language, and the narrowest margin that is accepted."""

    samples: dict[str, bytes]
    min_margin: float

    def coders(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        """One compressor per language. Matches of four bytes count, so word parts help."""
        out = []
        for lang, sample in sorted(self.samples.items()):
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=4, target_length=16,
                window_log=18, hash_log=15, chain_log=16, write_content_size=False)
            content.precompute_compress(compression_params=how)
            out.append((lang, zstandard.ZstdCompressor(dict_data=content, compression_params=how)))
        return out


def fit_languages(documents: DataFrame, *, texts_per_language: int = 400, sample_bytes: int = 1 << 17,
                  min_margin: float = 0.01) -> LanguageModel:
    """Collect ``sample_bytes`` of text per language from rows with ``text`` and ``lang``.

    The texts are ``texts_per_language`` rows chosen by a hash of the text (so
    copies count once). Each gives an equal share of the dictionary, larger
    where a language has fewer texts, from a hashed place in the text. Rows
    whose text or language is NULL teach nothing.
    """
    known = documents.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("h"))
    # Only texts with low hashes can be chosen. Leaving the others out first, with room to spare, keeps a
    # common language from filling one task. There is one size per language, as in the model itself.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("h").alias("texts"))
    bound = 4.0 * texts_per_language / F.col("texts") * 2.0**64 - 2.0**63
    share = F.ceil(sample_bytes / F.greatest(F.least("texts", F.lit(texts_per_language)), F.lit(1))).cast("int")
    start = F.pmod("h", F.greatest(F.length("text") - share, F.lit(0)) + 1).cast("int") + 1
    known = (known.join(F.broadcast(sizes), "lang").where(F.col("h").cast("double") <= bound)
             .select("lang", "h", F.substr("text", start, share).alias("piece")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = (known.groupBy("lang", "h").agg(F.min("piece").alias("piece"))
              .withColumn("rank", rank).where(F.col("rank") <= texts_per_language))
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        samples.setdefault(row.lang, []).append(row.piece)
    return LanguageModel({k: _bytes("\n".join(v))[:sample_bytes] for k, v in samples.items()}, min_margin)


def predict_language(model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for the text column.

    ``lang`` is the language of the smallest result, ties going to the first
    by name, and ``und`` for a text that is NULL or has no letter (also when
    no language was learned). ``score`` grows from 0 (all alike) towards 1 with
    the distance to the runner-up. ``accepted`` is false where that distance is
    under the model's margin.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders, min_margin = model.coders(), model.min_margin
        for texts in batches:
            yield pd.DataFrame([_choose(text, coders, min_margin) for text in texts],
                               columns=["lang", "score", "accepted"])

    return predict("text")


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _choose(text: str | None, coders: list, min_margin: float) -> tuple[str, float, bool]:
    if not text or not coders or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    data = _bytes(text)
    pieces = [data[start:start + PIECE] for start in range(0, len(data), PIECE)]
    sizes = sorted((sum(len(coder.compress(piece)) for piece in pieces), lang) for lang, coder in coders)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    margin = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], min(1.0, 2 * margin) ** 0.5, margin >= min_margin
