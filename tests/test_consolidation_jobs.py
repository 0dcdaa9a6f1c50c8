"""Consolidation jobs on the test tables against the plain-Python versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from sheetwise.plans import consolidation
from tests import consolidation_reference as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    cells = pd.read_parquet(os.path.join(d, "wb_cells.parquet"))
    return d, ref.run(cells)


def test_families(spark, case):
    d, res = case
    got = {r.path: r.family for r in consolidation.file_families(spark, d).collect()}
    assert got == res["families"]


def test_signatures(spark, case):
    d, res = case
    got = sorted((r.family, r.path, r.sheet_pos, r.sheet, list(r.tokens)) for r in consolidation.layout_signatures(spark, d).collect())
    assert got == sorted(res["signatures"])


def test_edges(spark, case):
    d, res = case
    got = {(r.family_a, r.family_b): r.score for r in consolidation.layout_similarity_edges(spark, d).collect()}
    assert got.keys() == res["edges"].keys()
    for k, v in res["edges"].items():
        assert got[k] == pytest.approx(v)


def test_groups_and_manifest(spark, case):
    d, res = case
    got = {r.path: r.group for r in consolidation.layout_groups(spark, d).collect()}
    assert got == res["groups"]
    man = sorted(tuple(r) for r in consolidation.group_manifest(spark, d).collect())
    assert man == sorted(res["manifest"])


def test_profiles(spark, case):
    d, res = case
    got = {(r.path, r.sheet_idx, r.col_idx): (r.filled, r.always_filled, r.single_valued)
           for r in consolidation.column_profiles(spark, d).collect()}
    assert got == res["profiles"]


def test_vacuous_split(spark, case):
    d, res = case
    got = {(r.path, r.sheet_idx, r.row_idx): r.discarded for r in consolidation.vacuous_row_split(spark, d).collect()}
    assert got == ref.vacuous_split(res)


def test_unified_headers(spark, case):
    d, res = case
    got = {}
    for r in consolidation.unified_headers(spark, d).collect():
        got.setdefault((r.group, r.sheet), []).append((r.position, r.header))
    got = {k: sorted(v) for k, v in got.items()}
    assert got == ref.unified_headers(res)


def test_consolidated_cells(spark, case):
    d, res = case
    want = ref.consolidated_cells(res, ref.vacuous_split(res), ref.unified_headers(res))
    got = [(r.group, r.sheet, r.path, r.row_idx, r.position, r.kind)
           for r in consolidation.consolidated_cells(spark, d).collect()]
    assert sorted(got) == sorted(want)
