"""Removing long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes has an anchor: the place in it whose 32 bytes
hash lowest. Equal windows have equal anchors, so repeats can only lie around
anchors that occur twice, and the text around those is all that is compared.
The pieces around equal anchors are sorted by what follows the anchor, an
enhanced suffix array; a stack turns its common-prefix lengths into a tree of
intervals, each a group of occurrences that go on alike. Where the bytes before
the anchor differ within a group, its members' own partners there tell how far
each occurrence reaches to the left.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.counting import frequent_features
from orderlens.llm.text import PrefixHashes, scramble

GRAM = 32
PLACES = np.uint64((1 << 24) - 1)
MARK_BITS = 26
BYTES_PER_PART = 1_000_000


class Anchors:
    """Anchors of a text's windows: hashes, places, and the first and last window of each."""

    def __init__(self, length: int):
        self.length = length
        self.hashes = PrefixHashes()

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``data`` is read in stretches, so a text of any length needs little memory."""
        parts = [self._stretch(data[at:at + (1 << 22) + self.length - 1], at)
                 for at in range(0, max(len(data) - self.length + 1, 1), 1 << 22)]
        return tuple(np.concatenate(p) for p in zip(*parts, strict=True))

    def _stretch(self, data: np.ndarray, at: int) -> tuple:
        if len(data) < self.length:
            return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3
        hashes = self.hashes(data, slice(None, -GRAM), slice(GRAM, None))
        ranked = (hashes & ~PLACES) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first place
        place = (_sliding_minimum(ranked, self.length - GRAM + 1) & PLACES).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        last = np.concatenate((first[1:] - 1, [len(place) - 1]))
        # The lowest hashes all begin with zeros; spread, they fall evenly on parts and marks.
        return scramble(hashes[place[first]]), place[first] + at, first + at, last + at


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, from running minima within blocks of that width."""
    count = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def repeated_spans(documents: DataFrame, *, length: int = 200) -> DataFrame:
    """Where each distinct text repeats: text_id, spans (array of start and end in bytes).

    A span is covered by strings of ``length`` bytes that also start elsewhere
    in the texts. ``text_id`` is the MD5 of the text; texts without repeats
    have no row. Copies of a whole text are one text here.
    """
    texts = documents.where(F.octet_length("text") >= length).select("text", F.unhex(F.md5("text")).alias("text_id"))

    def hashes():
        anchors = Anchors(length)
        return lambda texts: [anchors(np.frombuffer(text.encode(), np.uint8))[0] for text in texts]

    marked = _marks(frequent_features(texts, hashes, 2, 0.013))

    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(4, math.ceil(math.log2(max(size / BYTES_PER_PART, 1)))))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, seen = Anchors(length), set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                parts: dict[int, list[tuple]] = {}
                for text, text_id in batch.iloc[start:start + 500].itertuples(index=False, name=None):
                    if text_id in seen:  # the copies of a text within a task are cut once
                        continue
                    seen.add(text_id)
                    for anchor, before, piece, at in _pieces(text.encode(), anchors, marked, length):
                        parts.setdefault(anchor >> (64 - bits), []).append((anchor, before, piece, text_id, at))
                packed = [zstandard.compress(pickle.dumps(rows), 3) for rows in parts.values()]
                yield pd.DataFrame({"part": list(parts), "packed": packed})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, bytes] = {}  # equal pieces from different tasks are held once
        return _spans([(anchor, before, known.setdefault(piece, piece), text_id, at) for packed in rows.packed
                       for anchor, before, piece, text_id, at in pickle.loads(zstandard.decompress(packed))], length)

    return (texts.mapInPandas(cut, "part long, packed binary")
            .groupBy("part").applyInPandas(compare, "text_id binary, start int, end int")
            .groupBy("text_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))


def remove_repeats(documents: DataFrame, *, length: int = 200) -> DataFrame:
    """Cut every byte out of ``text`` that repeated strings of ``length`` bytes cover.

    Returns doc_id, n_bytes, removed (array of start and end in bytes, apart
    from each other) and kept (the remaining bytes), one row per input row. All
    occurrences go, the first too. NULL is an empty text; texts shorter than
    ``length`` stay as they are; a text that occurs twice is removed whole.
    """
    known = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    copies = (known.where(F.octet_length("text") >= length).groupBy(F.unhex(F.md5("text")).alias("text_id"))
              .agg(F.count("*").alias("copies")).where("copies > 1"))
    spans = repeated_spans(documents, length=length).join(copies, "text_id", "full")

    @F.pandas_udf("removed array<struct<start:int,end:int>>, kept binary")
    def cut(text: pd.Series, spans: pd.Series, copies: pd.Series) -> pd.DataFrame:
        out = []
        for t, found, n in zip(text, spans, copies, strict=True):
            data = t.encode()
            joined = join_spans([(0, len(data))] if n > 1 else [] if found is None else
                                [(span["start"], span["end"]) for span in found])
            borders = [0, *(x for span in joined for x in span), len(data)]
            out.append(([{"start": a, "end": b} for a, b in joined],
                        b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))))
        return pd.DataFrame(out, columns=["removed", "kept"])

    return (known.withColumn("text_id", F.unhex(F.md5("text"))).join(spans, "text_id", "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans", "copies").alias("cut"))
            .select("doc_id", "n_bytes", "cut.removed", "cut.kept"))


def _marks(anchors: DataFrame) -> np.ndarray:
    """A bit for the first ``MARK_BITS`` bits of each anchor: 8 MB whatever the number of anchors.

    Anchors that share a bit with a repeated one are compared in vain, no repeat is missed.
    """
    bit = F.shiftrightunsigned("feature", 64 - MARK_BITS)
    rows = (anchors.groupBy(F.shiftright(bit, 16).cast("int").alias("block"))
            .agg(F.collect_set(F.pmod(bit, F.lit(1 << 16)).cast("int")).alias("bits")).toArrow())
    marks = np.zeros(1 << MARK_BITS, np.uint8)
    for block, bits in zip(rows["block"].to_pylist(), rows["bits"], strict=True):
        marks[(block << 16) + bits.values.to_numpy()] = 1
    return np.packbits(marks, bitorder="little")


def _pieces(data: bytes, anchors: Anchors, marked: np.ndarray, length: int) -> Iterator[tuple]:
    """The distinct pieces around marked anchors: anchor, bytes before it, piece, and where it starts."""
    found, place, first, last = anchors(np.frombuffer(data, np.uint8))
    bucket = (found >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    keep = (marked[bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1 == 1
    pieces: dict[tuple, list[int]] = {}
    for anchor, p, a, b in zip(*(x[keep].tolist() for x in (found, place, first, last)), strict=True):
        pieces.setdefault((anchor, p - a, data[a:b + length]), []).append(a)
    return ((*piece, at) for piece, at in pieces.items())


def _spans(rows: list[tuple], length: int) -> pd.DataFrame:
    """Repeated spans, joined per text, from all pieces of some anchors."""
    found: dict[bytes, list[tuple[int, int]]] = {}
    rows.sort(key=itemgetter(0))
    for _, same in groupby(rows, key=itemgetter(0)):
        pieces: dict[tuple[int, bytes], list[tuple[bytes, list[int]]]] = {}
        for _, before, piece, text_id, at in same:
            pieces.setdefault((before, piece), []).append((text_id, at))
        distinct = list(pieces)
        reach = [{(0, len(piece))} if len(owners) > 1 or len(owners[0][1]) > 1 else set()
                 for (_, piece), owners in pieces.items()]
        if len(distinct) > 1:
            for depth, members in maximal_repeats([p[b:] for b, p in distinct], [p[:b][::-1] for b, p in distinct],
                                                  length):
                for i, left in members:
                    reach[i].add((distinct[i][0] - left, distinct[i][0] + depth))
        for spans, owners in zip(reach, pieces.values(), strict=True):
            for text_id, places in owners:
                found.setdefault(text_id, []).extend((at + a, at + b) for a, b in spans for at in places)
    out = [(text_id, a, b) for text_id, spans in found.items() for a, b in join_spans(spans)]
    return pd.DataFrame(out, columns=["text_id", "start", "end"])


def join_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    joined: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], b))
        else:
            joined.append((a, b))
    return joined


def maximal_repeats(after: list[bytes], before: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Groups of occurrences around one anchor that repeat at least ``length`` bytes.

    ``after`` holds what follows each occurrence, ``before`` what precedes it,
    read backwards. Yields the bytes a group shares after the anchor and its
    members, each with the bytes before the anchor that it shares with another.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    shared = [_common(after[a], after[b]) for a, b in zip(order, order[1:], strict=False)]
    longest = max(map(len, before))
    stack: list[tuple[int, int]] = []  # common length and left border of the open intervals
    for i, common in enumerate([*shared, -1]):
        left = i
        while stack and stack[-1][0] > common:
            depth, left = stack.pop()
            if depth + longest < length:
                continue
            group = sorted(order[left:i + 1], key=before.__getitem__)
            # Neighbours in the order of what precedes them share most of it.
            steps = [0, *(_common(before[a], before[b]) for a, b in zip(group, group[1:], strict=False)), 0]
            members = [(member, max(a, b)) for member, a, b in zip(group, steps, steps[1:], strict=False)
                       if depth + max(a, b) >= length]
            if members:
                yield depth, members
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, left))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8
