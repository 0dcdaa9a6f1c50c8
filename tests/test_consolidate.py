"""Consolidation steps on small made-up corpora with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetwise.operators import consolidate as cons


def cell_rows(path, file_ord, sheet, sheet_idx, n_sheets, grid):
    """Cells from a grid of values: str -> string, float -> float, bool -> bool, None -> empty,
    ('e', text) -> error, ('d', serial) -> datetime."""
    out = []
    for r, row in enumerate(grid):
        for c, v in enumerate(row):
            if v is None:
                continue
            base = (path, file_ord, sheet, sheet_idx, n_sheets, r, c)
            if isinstance(v, bool):
                out.append(base + ("bool", None, None, None, v))
            elif isinstance(v, (int, float)):
                out.append(base + ("float", None, None, float(v), None))
            elif isinstance(v, tuple):
                kind = "error" if v[0] == "e" else "datetime"
                out.append(base + ((kind, v[1], None, None, None) if kind == "error" else (kind, None, None, float(v[1]), None)))
            else:
                out.append(base + ("string", v, None, None, None))
    return out


def test_family_names(spark):
    df = spark.createDataFrame(
        [("a/Becas_MEX_23-24.xlsx",), ("Resumen.xlsx",), ("x/abcd.xlsx",), ("Becas_PUE_23-24_bajas.xlsx",),
         ("Plantilla_CUU__21-22.xlsx",), ("_ab_21-22.xlsx",)],
        "path string",
    )
    got = [r[0] for r in df.select(cons.family_name(cons.file_name(F.col("path")))).collect()]
    assert got == ["Becas", "Resumen", "abcd.xlsx", "Becas_PUE_23-24_bajas", "Plantilla", "_ab_21-22"]


def sigs(spark, rows):
    return spark.createDataFrame(rows, "family string, n int, sig array<array<string>>")


def test_similarity_scores(spark):
    s = sigs(spark, [
        ("A", 1, [["a", "b", "c", "d", "e"]]),
        ("B", 1, [["a", "b", "c", "d", "x"]]),
        ("C", 1, [["a", "b", "c", "x", "y"]]),
        ("E1", 0, []), ("E2", 0, []),
    ])
    got = {(r.family_a, r.family_b): r.score for r in cons.similarity_edges(s).collect()}
    assert got == {("A", "B"): pytest.approx(0.8), ("B", "C"): pytest.approx(0.8), ("E1", "E2"): 1.0}


def test_six_positions_of_point_eight_do_not_merge(spark):
    x = [["a", "b", "c", "d", "e"]] * 6
    y = [["a", "b", "c", "d", "z"]] * 6
    s = sigs(spark, [("X", 6, x), ("Y", 6, y)])
    assert cons.similarity_edges(s).count() == 0


def test_empty_positions_count_as_equal(spark):
    x = [[], [], [], [], ["a"]]
    y = [[], [], [], [], ["b"]]
    got = cons.similarity_edges(sigs(spark, [("X", 5, x), ("Y", 5, y)])).collect()
    assert [(r.family_a, r.family_b, r.score) for r in got] == [("X", "Y", pytest.approx(0.8))]


def test_chain_forms_one_group_named_by_longest(spark):
    fams = spark.createDataFrame(
        [("p1", "A", 0), ("p2", "BBB", 1), ("p3", "CC", 2), ("p4", "DDD", 3), ("p5", "Z", 4)],
        "path string, family string, file_ord int",
    )
    edges = spark.createDataFrame([("A", "BBB", 1.0), ("BBB", "CC", 1.0), ("CC", "DDD", 1.0)], "family_a string, family_b string, score double")
    got = {r.path: r.group for r in cons.layout_groups(spark, fams, edges).collect()}
    assert got == {"p1": "BBB", "p2": "BBB", "p3": "BBB", "p4": "BBB", "p5": "Z"}


def test_header_tokens(spark):
    df = spark.createDataFrame([("Nombre del profesor titular",), ("Total 2023",), ("  ",)], "s string")
    got = [r[0] for r in df.select(cons.header_token(F.col("s"))).collect()]
    assert got == ["ndp", "t\u0000", ""]
