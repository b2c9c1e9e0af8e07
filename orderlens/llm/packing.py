"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's hashed word counts are projected to three dimensions, and its
place on a Hilbert curve through that space is its sort key, so documents with
similar words become neighbours. Each range of the curve is one task, which
tokenizes its documents and lays them end to end into sequences; documents are
cut where a sequence is full, so only the last sequence of a task has padding.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.llm.text import PrefixHashes, word_hashes

DIMENSIONS, BITS = 3, 16
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Tokenizer:
    """Byte-level BPE from a rank file; the end-of-text mark in a text is one token.

    A text with about a million blanks in a row is too much for the splitting
    pattern. ``definition``, the same tokenizer as a JSON file, encodes those.
    """

    def __init__(self, ranks: bytes, definition: bytes):
        self.definition = definition
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=table,
                                          special_tokens={END_OF_TEXT: len(table)})

    def encode(self, text: str | None) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special={END_OF_TEXT}, disallowed_special=())
        except ValueError:
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_buffer(self.definition)


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (n, dimensions) with ``bits`` bits each.

    Works from the highest bit down: each level undoes the rotation and
    reflection of the cube it is in, then the coordinates' bits, read as a Gray
    code, are interleaved.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | (row >> level & 1)
    return index


@F.pandas_udf(LongType())
def curve_key(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A text's place on the curve; texts without words lie in the middle of the space."""
    hashes = PrefixHashes()
    directions = np.random.default_rng(7).standard_normal((4096, DIMENSIONS))
    for texts in batches:
        means = [np.empty((0, DIMENSIONS))]
        for start in range(0, len(texts), 32):
            words, first = word_hashes([(t or "").encode("utf-8", "replace") for t in texts[start:start + 32]], hashes)
            # A word's slot in the hashed vector adds that slot's direction.
            sums = np.concatenate((np.zeros((1, DIMENSIONS)),
                                   np.cumsum(directions[(words & np.uint64(4095)).astype(np.int64)], axis=0)))
            means.append(np.diff(sums[first], axis=0) / np.maximum(np.diff(first), 1)[:, None])
        mean = np.concatenate(means).round(9)  # equal texts get equal keys whatever stands before them
        spread = mean / (np.abs(mean) + 0.1)  # into (-1, 1)
        yield pd.Series(hilbert_index(((spread + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)))


def pack_documents(documents: DataFrame, ranks_file: str, *, length: int = 1024, separator: int = 0) -> DataFrame:
    """Tokenize ``text`` and lay the documents into sequences of at most ``length`` tokens.

    ``ranks_file`` is a byte-level BPE rank file; the tokenizer's JSON file
    stands beside it under the same name. Both are read on the driver. Each
    document is its tokens and one ``separator``; a NULL text counts as empty.
    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, doc_tokens, sequence_id, sequence offset, and tokens (unsigned
    32-bit little-endian). Pieces of a sequence follow each other without
    gaps. Repeated rows are packed as often as they occur.
    """
    files = documents.sparkSession.sparkContext.broadcast(
        [Path(ranks_file).read_bytes(), Path(ranks_file).with_suffix(".json").read_bytes()])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(*files.value)
        sequence, offset = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            pieces = []
            # One text at a time becomes a Python string: a worker keeps the memory that a whole batch of them takes.
            for doc_id, text in zip(batch["doc_id"].to_pylist(), (x.as_py() for x in batch["text"]), strict=True):
                tokens = np.append(tokenizer.encode(text), np.uint32(separator))
                start = 0
                while start < len(tokens):
                    piece = tokens[start:start + length - offset]
                    pieces.append((doc_id, start, len(piece), len(tokens), sequence, offset,
                                   piece.astype("<u4").tobytes()))
                    start, offset = start + len(piece), offset + len(piece)
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                if len(pieces) >= 1000:
                    yield _pieces(pieces)
                    pieces = []
            yield _pieces(pieces)

    ordered = (documents.select("doc_id", "text", curve_key("text").alias("key"))
               .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "text"))
    return ordered.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.binary() if name == "tokens" else pa.int64())
                                       for name, column in zip(names, columns, strict=True)], names)
