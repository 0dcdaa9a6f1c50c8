"""Exact vector search against all products in plain Python; vectors made up here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sheetwise.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def best(rows: list[tuple], k: int) -> set[tuple]:
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for i, v in vectors.items():
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in vectors.items() if j != i and len(w) == len(v))
            found |= {(i, r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("bits", [2, 6])
def test_equals_all_products(spark, monkeypatch, bits):
    monkeypatch.setattr(vector_search, "CANDIDATES_IN_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERIES_IN_BLOCK", 20)
    rng = random.Random(bits)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() for _ in range(8)]) for i in range(150)]
    rows += [(i, [0.5] * 8) for i in range(150, 230)]  # many ties
    rows += [(300, None), (305, []), (310, [None] * 8), (315, [math.nan] * 8), (320, [math.inf] * 8), (325, [0.25] * 3), (330, [1000.0] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows, rows[0], rows[160]]], SCHEMA)
    got = vector_search.most_similar(spark, table, F.col("vec_id") % 5 == 0, k=3, bits=bits).collect()
    rounded = [(r[0], r[1]) for r in table.drop("score").distinct().collect()]
    assert {tuple(r) for r in got} == best(rounded, 3)
    assert len(got) == len(best(rounded, 3))


def test_few_or_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.most_similar(spark, empty, F.lit(True)).collect() == []
    two = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [3.0, -1.0], "x")], SCHEMA)
    assert {tuple(r) for r in vector_search.most_similar(spark, two, F.lit(True)).collect()} == {(0, 1, 1, 65536), (1, 1, 0, 65536)}
