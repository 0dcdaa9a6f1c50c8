"""The layout join on many layouts made up here."""

from __future__ import annotations

import random

from sheetwise.operators import consolidate as cons

SCHEMA = "family string, n int, sig array<array<string>>"


def test_a_common_header_pairs_nothing(spark):
    """10,000 layouts share one header; every hundredth has a near copy."""
    rng = random.Random(3)
    rows, want = [], set()
    for i in range(10_000):
        tokens = ["nombre", *(f"h{i}_{k}" for k in range(9))]
        if i % 100 == 1:
            tokens = [*rows[-1][2][0][:-1], "changed"]
            want.add((f"f{i - 1:05}", f"f{i:05}"))
        rng.shuffle(tokens)
        rows.append((f"f{i:05}", 1, [tokens]))
    layouts = cons.distinct_layouts(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    assert cons.layout_candidates(layouts).count() < 1_000
    assert {(r.a, r.b) for r in cons.similar_layouts(layouts).collect()} == want


def test_equal_layouts_are_linked_once_each(spark):
    rows = [(f"f{i:03}", 1, [["a", "b"]]) for i in range(50)] + [("g", 0, []), ("h", 0, []), ("x", 1, [["c"]])]
    sigs = spark.createDataFrame(rows, SCHEMA)
    links = {tuple(r) for r in cons.layout_links(sigs).collect()}
    assert links == {("f000", f"f{i:03}") for i in range(1, 50)} | {("g", "h")}
    assert cons.similarity_edges(sigs).count() == 50 * 49 // 2 + 1
