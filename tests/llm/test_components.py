"""Connected components against a plain search, in one chunk and in many."""

import random

import pytest

from orderlens.llm.components import connected_components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [] if start in roots else [start]
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += near[node]
    return roots


@pytest.mark.parametrize("chunk_links", [250_000, 40])
def test_components_equal_a_plain_search(spark, chunk_links):
    draw = random.Random(2)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(7, i) for i in range(2000, 2040)]
    links = chain + star + [(draw.randrange(90), draw.randrange(90)) for _ in range(50)]
    links += [(5, 5), (None, 3), (4, None), chain[0], chain[0][::-1]]
    draw.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), chunk_links=chunk_links)
    assert sorted(map(tuple, found.collect())) == sorted(smallest_reachable(links).items())


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a binary, b binary")).count() == 0
