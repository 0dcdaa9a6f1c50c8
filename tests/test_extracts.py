"""Extract jobs against plain Python over the test tables."""

from __future__ import annotations

import collections
import os
import re

import pandas as pd
import pytest

from sheetwise.plans import corpus, enrollment, extracts, scholarships
from tests.consolidation_reference import cell_text
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def sheet_tables(data_dir: str, accept) -> dict[tuple, tuple[dict[int, str], list[tuple[int, dict[int, str]]]]]:
    """Per accepted (path, sheet_idx, sheet): header texts, then data rows, by column."""
    cells = pd.read_parquet(os.path.join(data_dir, "wb_cells.parquet"))
    cells = cells[cells.row_idx.notna() & cells.col_idx.notna()]
    rows = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in cells.to_dict("records"):
        if accept(r):
            value = cell_text(r)
            rows[r["path"], r["sheet_idx"], r["sheet"]][int(r["row_idx"])][int(r["col_idx"])] = "" if value is None or value != value else value
    out = {}
    for key, sheet in rows.items():
        anchored = sorted(i for i, row in sheet.items() if 0 in row)
        if anchored:
            out[key] = sheet[anchored[0]], [(i, sheet[i]) for i in anchored[1:]]
    return out


def test_selected_columns(spark, data_dir):
    want = []
    for (path, _, sheet), (header, rows) in sheet_tables(data_dir, lambda r: r["sheet"] in extracts.REQUESTS).items():
        names = extracts.REQUESTS[sheet] or [header[c] for c in sorted(header)]
        for position, name in enumerate(names):
            column = min((c for c, h in header.items() if h == name), default=None) if extracts.REQUESTS[sheet] else sorted(header)[position]
            want += [(path, sheet, i, position, name, row.get(column, "")) for i, row in rows]
    assert sorted(tuple(r) for r in extracts.selected_columns(spark, data_dir).collect()) == sorted(want)


def test_unique_value_tuples(spark, data_dir):
    want = set()
    for header, rows in sheet_tables(data_dir, lambda r: r["sheet"] == extracts.AWARD_SHEET).values():
        columns = [min((c for c, h in header.items() if h == name), default=None) for name in extracts.AWARD_LABELS]
        want |= {tuple(row.get(c, "") for c in columns) for _, row in rows}
    got = [tuple(r) for r in extracts.unique_value_tuples(spark, data_dir).collect()]
    assert got == sorted(want, key=lambda t: [v.encode() for v in t])


def test_staff_csv_export(spark, data_dir):
    def tidy(value: str) -> str:
        return re.sub("  +", " ", value.replace('"', "'")).replace(" ,", ",").replace(", ", ",")

    want = []
    staff = sheet_tables(data_dir, lambda r: r["sheet_idx"] == 0 and r["path"].rpartition("/")[2].startswith("Plantilla"))
    for (path, _, _), (header, rows) in staff.items():
        want += [(path, line, c, tidy(header[c]), tidy(row.get(c, ""))) for line, (_, row) in enumerate(rows, 1) for c in sorted(header)]
    assert sorted(tuple(r) for r in extracts.staff_csv_export(spark, data_dir).collect()) == sorted(want)


def test_scholarship_totals(spark, data_dir):
    assert_same(scholarships.scholarship_totals(spark, data_dir), scholarships.SCHOLARSHIP_TOTALS_SQL, data_dir)


def test_award_lines_keep_their_first_order(spark, data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "beca_awards.parquet")).astype(object)
    want = list(dict.fromkeys(tuple(None if v != v else v for v in r) for r in rows.where(rows.notna(), None).itertuples(index=False, name=None)))
    assert [tuple(r) for r in scholarships.award_lines_in_order(spark, data_dir).collect()] == want


def test_related_programmes(spark, sf_tiny):
    offers = {(r["Relacion"], r[enrollment.INSTITUTION], r[enrollment.PROGRAMME].strip()) for r in enrollment.enrollment_relations(spark, sf_tiny).collect()}
    want = {(name, rel, other, theirs) for rel, own, name in offers if own == "UAA" for rel2, other, theirs in offers if rel2 == rel and other != "UAA"}
    got = [tuple(r) for r in enrollment.related_programmes(spark, sf_tiny).collect()]
    assert set(got) == want and len(got) == len(want)


def test_an_empty_header_list_gives_all_columns(spark, sf_tiny):
    from sheetwise.operators import sheets

    cells = corpus.load_cells(spark, sf_tiny).filter("sheet = 'Seguimiento'")
    wide = sheets.select_by_header(cells, [])
    assert set(wide.columns[3:]) == {r.header for r in sheets.header_cells(cells).filter("header IS NOT NULL").collect()}
