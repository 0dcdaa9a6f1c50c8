"""Components and family names on small tables made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetwise.operators.components import connected_components
from sheetwise.operators.consolidate import family_name


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    other = spark.createDataFrame([(900, 901), (901, 901), (None, 3)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(spark, chain.unionByName(other)).collect()}
    assert got == {**dict.fromkeys(range(501), 0), 900: 900, 901: 900}
    assert connected_components(spark, chain.limit(0)).count() == 0


def plain_family(name: str) -> str:
    data = name.encode()
    if len(data) <= 9:
        return name
    stem = name.rsplit(".", 1)[0].encode()
    if len(stem) > 5 and stem[-3:-2] == b"-":
        return (stem[:-5].rstrip(b"_")[:-3].rstrip(b"_") or stem).decode("utf-8", "replace")
    return stem.decode()


def test_family_names_count_bytes(spark):
    names = ["Evaluación.xlsx", "Evaluación_MEX_23-24.xlsx", "Becasñ_23-24.xlsx", "áéíóú-éí.xlsx", "Becas_MEX_23-24.xlsx",
             "abcd.xlsx", "ñññññ1-24.xlsx", "MEX_23-24.xlsx", "a.b_PUE_23-24.xlsx", "señal_ñ_-24.xlsx"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", family_name(F.col("name")).alias("family"))
    assert {r.name: r.family for r in rows.collect()} == {n: plain_family(n) for n in names}
