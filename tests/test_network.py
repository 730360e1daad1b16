"""Sections nothing can replace, against removing every link in turn."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from galeforce.operators.graph import bridges


def reached(links: set[tuple], start) -> set:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    seen, queue = {start}, [start]
    for node in queue:
        fresh = near[node] - seen
        seen |= fresh
        queue += fresh
    return seen


def plain_bridges(links: set[tuple]) -> list[tuple]:
    links, found = {(min(p), max(p)) for p in links if p[0] != p[1]}, []
    for a, b in links:
        one = reached(links - {(a, b)}, a)
        if b not in one:
            found.append((a, b, min(len(one), len(reached(links - {(a, b)}, b)))))
    return sorted(found)


def test_bridges_equal_removing_each_link(spark):
    rng = random.Random(4)
    links = {(rng.randrange(60), rng.randrange(60)) for _ in range(55)}  # trees, rings and loops
    links |= {(n, n + 1) for n in range(100, 117)} | {(b, a) for a, b in list(links)[:9]}
    frame = spark.createDataFrame(sorted(links) * 2, "src long, dst long")
    assert sorted(map(tuple, bridges(frame).collect())) == plain_bridges(links)


def test_no_links_have_no_bridges(spark):
    assert bridges(spark.createDataFrame([(3, 3)], "src long, dst long")).isEmpty()
