"""Typed unions, ordered numbering and ordered distinct rows, on tables made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sheetwise.operators import summarize
from sheetwise.operators.numbering import number_rows
from sheetwise.operators.unite import unite_tables


def test_unlike_columns_unite_without_loss(spark):
    a = spark.createDataFrame([(1, 2, True, 2**53 + 1)], "Clave int, Monto int, Activo boolean, Folio long")
    b = spark.createDataFrame([("x", 2.5, 7.0, 0.25)], "`  clave` string, monto double, Nota double, Folio double")
    c = spark.createDataFrame([(2**40, None)], "MONTO long, Fecha date").withColumn("Vacía", F.lit(None))
    got = unite_tables({"a": a, "b": b, "c": c})
    assert got.dtypes == [("source", "string"), ("Clave", "string"), ("Monto", "double"), ("Activo", "boolean"), ("Folio", "string"),
                          ("Nota", "double"), ("Fecha", "date"), ("Vacía", "void")]
    assert [tuple(r) for r in got.orderBy("source").collect()] == [
        ("a", "1", 2.0, True, "9007199254740993", None, None, None),
        ("b", "x", 2.5, None, "0.25", 7.0, None, None),
        ("c", None, float(2**40), None, None, None, None, None)]


def test_numbers_follow_the_order_across_tasks(spark):
    """Half of all rows have one key; many tasks number them."""
    rng = random.Random(1)
    rows = [("a" if i % 2 else rng.choice(["b", None, "c"]), i) for i in range(4_000)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(spark.createDataFrame(rows, "k string, at int").repartition(5), ["at"], ["k"])
        tasks = numbered.filter("k = 'a'").select("number", "at").collect()
        whole = number_rows(spark.createDataFrame(rows, "k string, at int"), ["at"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.number, r["at"]) for r in tasks) == [(i // 2, i) for i in range(4_000) if i % 2]
    assert all(r.number == r["at"] for r in whole)
    for key in ("b", "c", None):
        want = sorted(i for k, i in rows if k == key)
        assert sorted((r.number, r["at"]) for r in numbered.filter(F.col("k").eqNullSafe(F.lit(key))).collect()) == list(enumerate(want))


def test_distinct_rows_keep_their_first_order(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcdefg"), rng.choice([1, None])) for i in range(300)]
    want = list(dict.fromkeys(r[1:] for r in rows))
    rng.shuffle(rows)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "at int, x string, y int").repartition(parts)
        assert [tuple(r) for r in summarize.dedup_in_order(df, ["at"], ["x", "y"]).collect()] == want
