"""Quality rules applied as a short-circuit cascade.

A text is rejected by the first rule it fails, so cheap rules that reject much
should come first. Each rule's cost and the share of texts it rejects are
measured on a sample, and the rules are ordered by rejections per second.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import WORD_GAP

BLANKS = " \t\n\x0b\f\r"


def text_words(text: Column) -> Column:
    """Words of a text; none for NULL or blank texts."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_GAP))


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def capital_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\p{Lu}")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def triple_hashes(words: Column) -> Column:
    """Hash of every three words in a row."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def repeated_words(triples: Column) -> Column:
    """Words inside three-word runs that occur at least twice.

    Only texts with a repeated run do the work: their runs are sorted by hash,
    those equal to a neighbour are put back in text order, and each adds the
    words up to the next one, three at most.
    """
    placed = F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(runs: Column) -> Column:
        twice = F.filter(runs, lambda r, i: (F.get(runs, i - 1)["h"] == r["h"]) | (F.get(runs, i + 1)["h"] == r["h"]))
        return F.sort_array(F.transform(twice, lambda r: r["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # transform over a one-element array names an intermediate value, which is then computed once.
    named = F.transform(F.transform(F.array(placed), positions), covered)[0]
    none = F.size(F.array_distinct(triples)) == F.size(triples)
    return F.when(none, F.lit(0)).otherwise(named).cast("long")


def measure(documents: DataFrame) -> DataFrame:
    """Add the measures that the rules use; a NULL text measures as an empty one."""
    text = F.col("text")
    return (documents.withColumn("words", text_words(text)).withColumn("triples", triple_hashes(F.col("words")))
            .withColumns({"n_words": F.size("words").cast("long"), "word_chars": word_chars(F.col("words")),
                          "n_symbols": symbol_count(text), "n_capitals": capital_count(text),
                          "n_dup_lines": repeated_lines(text), "n_repeat_words": repeated_words(F.col("triples"))})
            .drop("words", "triples"))


def default_rules(measures: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Conditions that reject a text, by name. ``measures`` gives each measure's column."""
    words = measures("n_words")
    return {
        "few_words": words < 50,
        "symbols": 10 * measures("n_symbols") > 3 * words,
        "capitals": 2 * measures("n_capitals") > measures("word_chars"),
        "odd_word_length": (measures("word_chars") > 15 * words) | (measures("word_chars") < 2 * words),
        "repeated_lines": 20 * measures("n_dup_lines") > words,
        "repeated_words": 100 * measures("n_repeat_words") > 50 * words,
    }


def text_measures(text: Column, words: Column | None = None) -> Callable[[str], Column]:
    """Measures computed from the text (and its words, if known), so a rule pays only for its own."""
    words = text_words(text) if words is None else words
    made = {"n_words": F.size(words), "word_chars": word_chars(words), "n_symbols": symbol_count(text),
            "n_capitals": capital_count(text), "n_dup_lines": repeated_lines(text),
            "n_repeat_words": F.transform(F.transform(F.array(words), triple_hashes), repeated_words)[0]}
    return made.__getitem__


def order_rules(documents: DataFrame, rules: dict[str, Column], *, sample_rows: int = 2000) -> dict[str, Column]:
    """The rules by falling rejections per second, both measured on up to ``sample_rows`` rows.

    The order changes which rule is named for a text that fails several, and
    the time taken, never whether a text is rejected.
    """
    # One task reads partitions in turn until it has enough rows; a plain limit takes as many from every partition.
    sample = documents.coalesce(1).limit(sample_rows).persist()
    rows = sample.count()
    gain = {}
    for name, fails in rules.items():
        start = time.perf_counter()
        rejected = sample.select(F.count_if(fails).alias("n")).first().n
        gain[name] = rejected / max(rows, 1) / (time.perf_counter() - start)
    sample.unpersist()
    return dict(sorted(rules.items(), key=lambda rule: -gain[rule[0]]))


def rejecting_rule(rules: dict[str, Column]) -> Column:
    """Name of the first rule that rejects the row, NULL for none. Later rules are not evaluated."""
    first, *rest = rules.items()
    chain = F.when(first[1], first[0])
    for name, fails in rest:
        chain = chain.when(fails, name)
    return chain


def rejects_text(text: Column, order: Iterable[str]) -> Column:
    """Name of the first default rule, in this order, that rejects the text, NULL for none.

    The text is cut into words once for all rules.
    """
    def judge(words: Column) -> Column:
        rules = default_rules(text_measures(text, words))
        return rejecting_rule({name: rules[name] for name in order})

    # transform over a one-element array names an intermediate value, which is then computed once.
    return F.transform(F.array(text_words(text)), judge)[0]
