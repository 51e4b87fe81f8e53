"""Connected components against a plain search, in one block of links and in many."""

from __future__ import annotations

import random

import pytest

from tripflow.llm.components import connected_components


def plain_components(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start in found:
            continue
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


@pytest.mark.parametrize("block", [1 << 19, 40])
def test_components_equal_a_plain_search(spark, block):
    rng = random.Random(3)
    chain = [(k + 1, k) for k in range(1000, 1060)]
    hub = [(5, k) for k in range(2000, 2060)]
    pairs = [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    links = [x for x in chain + hub + pairs + pairs[:9] if x[0] != x[1]]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (7, 7)], "a long, b long"), block).collect()
    assert len(found) == len({x["node"] for x in found})
    assert {x["node"]: x["component"] for x in found} == plain_components(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
