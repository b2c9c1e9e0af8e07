"""Near-duplicate vectors and vector codes against brute force. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from orderlens.llm import near_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    base = random.standard_normal((250, 16))
    near = base[:60] + 0.1 * random.standard_normal((60, 16))
    crowd = base[7] + 0.12 * random.standard_normal((90, 16))
    vectors = [*base, *near, *crowd, *base[:5], 3 * base[9], 1e30 * base[9] / 10, base[10] / 1e6]
    rows = [(int(i), [float(np.float32(x)) for x in v], int(i) % 250 % 3 if i < 310 else 1, "x")
            for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [NAN] * 16, [1.0] * 15 + [INF], [1.0] * 3]
    rows += [(1000 + i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(2000, rows[0][1], None, None), (None, rows[1][1], 1, None)]


def test_near_vectors_equal_brute_force(spark, rows, tmp_path):
    embeddings = spark.createDataFrame(rows, SCHEMA).repartition(3)
    usable = [(i, np.array(v, float), label) for i, v, label, _ in rows
              if i is not None and label is not None and v and len(v) == 16 and None not in v
              and all(map(math.isfinite, v)) and any(v)]
    root, links = {i: i for i, *_ in rows if i is not None}, {i: 0 for i, *_ in rows if i is not None}
    for i, v, label in usable:
        for j, w, other in usable:
            if i < j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    for block in (1024, 20):
        found = near_vectors.near_vectors(embeddings, f"{tmp_path}/{block}", flips=3, block=block).collect()
        assert len(found) == len(rows)
        assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id is not None} == {
            i: (n, root[i]) for i, n in links.items()}
    assert max(links.values()) > 60
    assert near_vectors.near_vectors(embeddings.limit(0), f"{tmp_path}/none").count() == 0


def test_pairs_at_the_limit_are_found():
    random = np.random.default_rng(6)
    units = near_vectors._units(random.standard_normal((20_000, 64)))
    away = random.standard_normal(units.shape)
    away = near_vectors._units(away - (away * units).sum(1, keepdims=True) * units)
    mean, projection = near_vectors.fit_codes(units[:4096])
    a, b = (near_vectors.cells_of((v - mean) @ projection, 4, 2) for v in (units, 0.98 * units + math.sqrt(1 - 0.98**2) * away))
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).mean() > 0.999


def plain_codes(rows, entries, rounds=4, parts=4):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows
            if v and len(v) == 16 and None not in v and all(abs(x) < 2**17 for x in v)]
    cut = {n: [v[4 * p:4 * p + 4] for p in range(parts)] for n, (_, v, _) in enumerate(kept)}
    start = sorted(range(len(kept)), key=lambda n: (kept[n][0] is None, kept[n][0]))[:entries]
    books = [[cut[n][p] for n in start] for p in range(parts)]

    def nearest(p, point):
        return min((sum((x - y) ** 2 for x, y in zip(point, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for k, members in groups.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    best = {n: [nearest(p, v[p]) for p in range(parts)] for n, v in cut.items()}
    errors = {n: sum(d for d, _ in b) for n, b in best.items()}
    return sorted(((str(i), "".join(f"{k:02x}" for _, k in best[n]), errors[n],
                    sum(e for m, e in errors.items() if kept[m][2] == label), digest)
                   for n, (i, _, label) in enumerate(kept)))


@pytest.mark.parametrize("entries, side", [(32, 64), (32, 5000), (256, 700)])
def test_vector_codes_equal_brute_force(spark, rows, tmp_path, entries, side):
    rows = rows[200:] + rows[:5] if entries == 32 else rows[-120:]
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "a"),
                                        entries=entries, side=side)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == plain_codes(rows, entries)


def test_no_vectors_to_code(spark, rows, tmp_path):
    none = spark.createDataFrame(rows[-9:-2], SCHEMA).where("embedding is null or size(embedding) = 0")
    assert vector_codes.encode_vectors(none, str(tmp_path)).count() == 0
