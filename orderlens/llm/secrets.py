"""Finding secrets in text: fixed patterns, and character models for the rest.

Three patterns find keys by their usual form. Other random-looking strings are
found with two character Markov models, one of random strings and one of
ordinary identifiers: a string whose characters follow each other more as in
the first is reported. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}",
}
#: Long strings without digits, cut from the text as the random ones are: words, compounds, identifiers, paths.
PLAIN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]{10,}+(?![0-9])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1
SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once: transform over a one-element array names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The array cut into about as many blocks as each has items.

    Results that grow item by item are copied at every step. Growing them
    within blocks, then over the blocks, keeps texts with many matches cheap.
    """
    def cut(items: Column) -> Column:
        size = F.greatest(F.size(items), F.lit(1))
        step = F.ceil(F.sqrt(size)).cast("int")
        return F.transform(F.sequence(F.lit(0), size - 1, step), lambda i: F.slice(items, i + 1, step))

    return _named(items, cut)


def _matches(text: Column, kind: str) -> Column:
    """Spans of a pattern's matches. Their places follow from the lengths of the text between them."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else found
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), found.alias("all"), value.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        part["value"].alias("found"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def shifted(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.concat(ends, F.array(F.get(ends, F.size(ends) - 1) + b["end"])))
        return _named(starts, lambda starts: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            block["spans"], lambda s: F.struct((s["start"] + F.get(starts, i)).alias("start"), s["kind"].alias("kind"),
                                               (s["end"] + F.get(starts, i)).alias("end"), s["found"].alias("found"))))))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPAN).alias("spans"))
    blocks = F.transform(_blocks(parts), lambda block: F.aggregate(block, start, add))
    spans = F.filter(_named(blocks, shifted), lambda s: s["found"].isNotNull())
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Spans (start, kind, end, found) of the three fixed patterns by place; code points, end exclusive.

    Matches are taken from the left without overlaps within a kind; those
    whose secret part is too short are dropped.
    """
    assign = F.when(text.contains("=") | text.contains(":"), _matches(text, "assign")).otherwise(F.array().cast(SPAN))
    access = F.when(text.contains("AKIA"), _matches(text, "access")).otherwise(F.array().cast(SPAN))
    return F.sort_array(F.concat(F.filter(assign, lambda s: F.length(s["found"]) >= 6),
                                 F.filter(access, lambda s: F.length(s["found"]) >= 20), _matches(text, "hex")))


def labelled_samples(documents: DataFrame, *, max_texts: int = 20_000) -> DataFrame:
    """Samples (value, secret) to learn from: what the fixed patterns find, and long strings without digits.

    Taken from at most ``max_texts`` texts, chosen by a hash of their id.
    """
    ids = documents.select("doc_id").where("doc_id is not null").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id")).limit(max_texts)
    text = documents.where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    secret = text.select(F.explode(F.transform(base_spans(F.col("text")), lambda s: s["found"])).alias("value"))
    plain = text.select(F.explode(F.regexp_extract_all("text", F.lit(PLAIN), F.lit(0))).alias("value"))
    return secret.withColumn("secret", F.lit(True)).unionByName(plain.withColumn("secret", F.lit(False)))


def train_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random string to identifier) of each pair of characters.

    ``samples`` has the columns value and secret. A value counts once. Each
    model is a smoothed table of which character follows which; without
    samples all ratios are 0.
    """
    values = samples.where("value is not null").select("value", "secret").distinct()
    pairs = values.select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {True: [0.0] * SIZE**2, False: [0.0] * SIZE**2}
    for row in pairs.groupBy("secret", "pair").count().collect():
        counts[row.secret][row.pair] = float(row["count"])
    ratios = []
    for first in range(SIZE):
        rows = [counts[secret][first * SIZE:(first + 1) * SIZE] for secret in (True, False)]
        likely = [[math.log((n + 0.5) / (sum(row) + 0.5 * SIZE)) for n in row] for row in rows]
        ratios += [a - b for a, b in zip(*likely, strict=True)]
    return ratios


def _pairs(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    place = F.transform(F.split(value, ""), _place)
    return F.slice(F.transform(place, lambda p, i: p * SIZE + F.get(place, i + 1)), 1,
                   F.greatest(F.size(place) - 1, F.lit(0)))


def _place(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


def random_spans(text: Column, ratios: list[float], *, threshold: float = 0.5) -> Column:
    """Spans of strings of 16 or more characters, a letter among them, that look random.

    Their mean ratio per pair of characters is over ``threshold``, or over 0 in
    strings without digits: words and identifiers, which the second model was
    learned from, lie well below. Runs of a few characters are not random.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def mean(value: Column) -> Column:
        pairs = _pairs(value)
        return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.get(table, p)) / F.size(pairs)

    def varied(value: Column) -> Column:
        return F.size(F.array_distinct(F.split(value, ""))) > 5

    return F.filter(_matches(text, "random"), lambda s: F.when(s["found"].rlike("[0-9]"), mean(s["found"]) > threshold)
                    .otherwise(varied(s["found"]) & (mean(s["found"]) > 0)))


def find_secrets(documents: DataFrame, ratios: list[float], *, threshold: float = 0.5) -> DataFrame:
    """Add ``base`` and ``spans``: the fixed patterns' spans, and those with the random strings beside them.

    A random string that overlaps a base span is not reported again. A NULL
    text has no spans. Input columns named ``base`` or ``spans`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumns({"base": base_spans(text), "spans": random_spans(text, ratios, threshold=threshold)})

    def apart(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["start"], F.get(block, F.size(block) - 1)["end"]
        near = F.filter("base", lambda b: (b["start"] < last) & (first < b["end"]))
        return _named(near, lambda near: F.filter(
            block, lambda s: ~F.exists(near, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))

    return found.withColumn("spans", F.sort_array(F.concat("base", F.flatten(F.transform(_blocks(F.col("spans")), apart)))))


def count_spans(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans (sorted by start) replaced by ``mark``."""
    def cut(text: Column, offset: Column) -> Callable[[Column, Column], Column]:
        def step(state: Column, span: Column) -> Column:
            start, end = span["start"] - offset, span["end"] - offset
            before = F.substring(text, state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
            hidden = F.when(start >= state["at"], F.lit(mark)).otherwise("")
            return F.struct(F.greatest(end, state["at"]).alias("at"), F.concat(state["text"], before, hidden).alias("text"))
        return step

    def joined(blocks: Column) -> Column:
        # Each block of spans works on its own stretch of text, from where the blocks before it end.
        reach = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.concat(ends, F.array(F.greatest(
            F.get(ends, F.size(ends) - 1), F.array_max(F.transform(b, lambda s: s["end"]))))))
        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

        def hide(ends: Column) -> Column:
            parts = F.transform(blocks, lambda block, i: _named(
                F.substring(text, F.get(ends, i) + 1, F.get(ends, i + 1) - F.get(ends, i)),
                lambda stretch: F.aggregate(block, begin, cut(stretch, F.get(ends, i)))["text"]))
            return F.concat(F.array_join(parts, ""), F.substring(text, F.get(ends, F.size(ends) - 1) + 1, F.length(text)))

        return _named(reach, hide)

    return F.when(F.size(spans) == 0, text).otherwise(_named(_blocks(spans), joined))
