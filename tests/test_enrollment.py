"""First-seen relation ids and the closed level recode."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sheetwise.plans import enrollment


def test_first_seen_ids_across_files(spark):
    rows = spark.createDataFrame(
        [("f1", 0, 4, "A"), ("f1", 0, 5, "A"), ("f1", 0, 6, "B"), ("f2", 1, 4, "A"), ("f2", 1, 9, "C")],
        "path string, file_ord int, row_idx int, k string",
    )
    got = sorted((r.path, r.row_idx, r.Relacion) for r in enrollment.first_seen_ids(rows, ["k"]).collect())
    assert [g[2] for g in got] == [0, 0, 2, 0, 4]


def test_level_recode(spark):
    df = spark.createDataFrame([("LICENCIATURA EN EDUCACIÓN NORMAL",), ("DOCTORADO",), (None,)], "l string")
    got = [r[0] for r in df.select(enrollment.recode_closed(F.col("l"), enrollment.LEVEL_RECODE)).collect()]
    assert got == ["LICENCIATURA", "DOCTORADO", None]
    bad = spark.createDataFrame([("BACHILLERATO",)], "l string")
    with pytest.raises(Exception, match="BACHILLERATO"):
        bad.select(enrollment.recode_closed(F.col("l"), enrollment.LEVEL_RECODE)).collect()
