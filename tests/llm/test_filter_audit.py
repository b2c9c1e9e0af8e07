"""The filter audit against plain loops over all orders. All texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations
from time import process_time

import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    None, "", "Two words", LONG, LONG, LONG.upper(), LONG + " #", "one two " * 80, "A\x0bB\tC D", "x" * 100_000,
    LONG + " é", "AB CD EF | " * 50, LONG.title(), "one two " * 80, " ".join(f"w{i} w{i}" for i in range(900)),
    "\n two  words\r\n", " \t\x0c", " " + LONG + " ", "one\x1ctwo\x85three\u2003four\xa0five",
]


def expected(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[place] == 1} for place in (0, 1))
    fails = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
        fails.append((lang or "", doc_id, {name for name, bad in failed.items() if bad}))
    result = {}
    for part in {lang for lang, *_ in fails}:
        docs, total = [(i, f) for lang, i, f in fails if lang == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                total[name] += len(gone)
                redundant = sum(name in f for _, f in docs) - len(gone)
                left = [(i, f) for i, f in left if name not in f]
                result[part, order, step] = [
                    len(left), len(gone), redundant, sum(f == {name} for _, f in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (lang, order, step), row in result.items():
            if lang == part:
                row.append(total[order[step - 1]])
    return result


def test_audit_equals_plain_loops(spark, tmp_path):
    rows = [(2**60 + i, text, ("en", "de", None, "")[i % 4]) for i, text in enumerate(TEXTS)]
    rows += [(None, LONG, "en"), (3, LONG, "de"), rows[7], rows[3]]
    labels = [(2**60 + i, i % 2, int(i % 3 == 0)) for i in range(12)] + [(None, 1, 1), (3, None, 1), (3, 1, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("digest", F.lit(1))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents.repartition(3), marks, f"{tmp_path}/audit").collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected(rows, labels)
    assert len(found) == 600 * 3


def test_matrix_holds_the_words_of_every_document(spark, tmp_path):
    rows = [(i, text, "en") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2)
    matrix = filter_audit.term_matrix(documents, str(tmp_path), shard_entries=150, buckets=7).collect()
    columns = spark.read.parquet(f"{tmp_path}/dictionary").collect()
    words, terms = {r.term: bytes(r.word) for r in columns}, {(r.shard, r.place): r.term for r in columns}
    assert len(words) == len({w for t in TEXTS for w in (t or "").encode().split()}) and len(matrix) > 2
    for shard in matrix:
        for place, doc_id in enumerate(shard.doc_id):
            entries = range(shard.starts[place], shard.starts[place + 1])
            text = [words[terms[shard.shard, shard.entries[e]]] for e in entries for _ in range(shard.counts[e])]
            assert sorted(text) == sorted((TEXTS[int(doc_id)] or "").encode().split())


def test_shards_take_less_time_than_a_loop_over_words():
    texts = [" ".join(f"word{i * j % 30_011}" for j in range(1, 501)) for i in range(1, 1001)]
    batch = pa.record_batch([pa.array(map(str, range(1000))), pa.array(["en"] * 1000), pa.array(texts)], ["doc_id", "lang", "text"])

    def loop():
        places, entries, counts = {}, [], []
        for text in texts:
            found = Counter(text.encode().split())
            entries += [places.setdefault(word, len(places)) for word in found]
            counts += found.values()
        return len(entries)

    def shards():
        return sum(len(shard["entries"][0]) for shard in filter_audit._cut_shards(iter([batch]), 1_000_000))

    def seconds(job):
        start = process_time()
        job()
        return process_time() - start

    assert shards() == loop()
    assert min(seconds(shards) for _ in range(5)) < 0.8 * min(seconds(loop) for _ in range(5))


def test_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents, labels, str(tmp_path)).count() == 0
