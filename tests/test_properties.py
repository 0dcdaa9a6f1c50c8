"""Properties that must hold whatever the partitioning or the input."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwise.operators import consolidate as cons
from sheetwise.operators import sheets
from sheetwise.plans import researchers, scholarships


def test_summary_survives_repartitioning(spark, sf_small):
    awards = spark.read.parquet(os.path.join(sf_small, "beca_awards.parquet"))
    one = scholarships.scholarship_summary(awards.coalesce(1))[2].collect()
    many = scholarships.scholarship_summary(awards.repartition(13, "student_name"))[2].collect()
    assert one == many


def test_kept_and_discarded_rows_cover_all_data_rows(spark, data_root):
    cells = spark.read.parquet(os.path.join(data_root, "odd", "wb_cells.parquet"))
    inc = cells.withColumn("group", F.lit("g")).withColumn("sheet_key", F.lit("s")).filter(
        sheets.output_sheet(F.col("sheet")))
    split = cons.vacuous_row_split(inc, cons.column_profiles(cells))
    rows = sheets.data_rows(cells.filter(sheets.output_sheet(F.col("sheet"))))
    assert split.count() == rows.count() == split.join(rows, sheets.ROW_KEY, "left_semi").count()


def test_profiles_survive_repartitioning(spark, data_root):
    cells = spark.read.parquet(os.path.join(data_root, "sf0.001", "wb_cells.parquet"))
    a = sorted(tuple(r) for r in cons.column_profiles(cells.coalesce(1)).collect())
    b = sorted(tuple(r) for r in cons.column_profiles(cells.repartition(11, "col_idx")).collect())
    assert a == b



def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


# Made-up keys over a tiny alphabet, so that near matches are common.
KEYS = st.lists(st.text(alphabet="abñ ", min_size=1, max_size=7), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(KEYS, KEYS)
def test_edit_distance_pairs_equal_brute_force(spark, left, right):
    lt = spark.createDataFrame([("x", k) for k in left], "block string, key string")
    rt = spark.createDataFrame([("x", k) for k in right], "block string, key string")
    got = sorted(tuple(r) for r in researchers.edit_distance_pairs(lt, rt, "block", "key", 2).select("a", "b", "distance").collect())
    want = sorted({(a, b, _lev(a, b)) for a in left for b in right if _lev(a, b) <= 2})
    assert got == want


SIGS = st.lists(st.lists(st.sampled_from(["a", "b", "c", "nd"]), max_size=4), min_size=1, max_size=3)


def _score(x, y):
    total = 0.0
    for a, b in zip(x, y):
        if len(a) > len(b):
            a, b = b, a
        m = max(len(a), len(b))
        total += 1.0 if m == 0 else 1.0 - sum(1 for e in b if e not in a) / m
    return total / len(x)


@settings(max_examples=15, deadline=None)
@given(st.lists(SIGS, min_size=2, max_size=6))
def test_similarity_edges_equal_brute_force(spark, sigs):
    fams = [(f"f{i}", len(s), s) for i, s in enumerate(sigs)]
    df = spark.createDataFrame(fams, "family string, n int, sig array<array<string>>")
    got = {(r.family_a, r.family_b) for r in cons.similarity_edges(df).collect()}
    want = set()
    for i, (fa, na, sa) in enumerate(fams):
        for fb, nb, sb in fams[i + 1:]:
            if sa == sb or (na == nb and max(_score(sa, sb), _score(sb, sa)) >= 0.8):
                want.add((min(fa, fb), max(fa, fb)))
    assert got == want
