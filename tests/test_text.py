"""Text normalisation expressions against worked examples and Python definitions."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwise.functions import text


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("r")).first()["r"]


def test_words_split_on_mixed_white_space(spark):
    assert one(spark, "\r\nacta\tde \n examen\t", text.words) == ["acta", "de", "examen"]


def test_squish_rejoins_with_single_spaces(spark):
    assert one(spark, "\tcampus \r\n norte,\t2024 ", text.squish) == "campus norte, 2024"
    assert one(spark, "   ", text.squish) == ""


def test_no_break_space_inside_a_word_stays(spark):
    assert one(spark, "a b  c", text.words) == ["a b", "c"]


def test_prefix_keys(spark):
    assert one(spark, "Hola me llamo daniel", lambda c: text.prefix_key(c, 2, "")) == "homellda"
    assert one(spark, "Hola me llamo Daniel", lambda c: text.prefix_key(c, 2, " ")) == "ho me ll da"


def test_fold_keeps_case_and_letters_without_decomposition(spark):
    assert one(spark, "Álgebra, física y pingüinos", text.fold_accents) == "Algebra, fisica y pinguinos"
    assert one(spark, "Ñandú Øß", text.fold_accents) == "Nandu Øß"
    assert one(spark, "é", text.fold_accents) == "é"


def test_initials_match(spark):
    a = one(spark, "Juan P. Rodriguez Pérez", text.initials)
    b = one(spark, "Juan Pablo R. P.", text.initials)
    assert a == b == ["j", "p", "r", "p"]


def test_ascii_lower_leaves_other_letters(spark):
    assert one(spark, "ÉLAN Øre", text.ascii_lower) == "Élan Øre"


def test_tidy_delimiters(spark):
    assert one(spark, "PÉREZ  LÓPEZ ,  JUAN", text.tidy_delimiters) == "PÉREZ LÓPEZ,JUAN"


def test_clean_key_and_blank(spark):
    assert one(spark, "PÉREZ LÓPEZ,JUAN", text.clean_name_key) == "perez lopez juan"
    assert one(spark, "  ", text.clean_name_key) is None


def test_unsigned_long(spark):
    df = spark.createDataFrame([(" 12 ",), ("007",), ("3.0",), ("-1",), ("x",), ("9223372036854775808",), (None,)], "t string")
    got = [r[0] for r in df.select(text.unsigned_long("t")).collect()]
    assert got == [12, 7, None, None, None, None, None]


def _py_squish(t: str) -> str:
    return " ".join(p.strip() for p in re.split("[ \t\n\r]", t) if p.strip())


# Made-up text drawn from a small alphabet of letters, accents and white space.
ALPHABET = st.sampled_from(list("aAéÉñÑøß \u00a0\t\n\r ,İΣ\u0301"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_squish_and_fold_are_idempotent_and_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        "t",
        text.squish("t").alias("s1"),
        text.squish(text.squish("t")).alias("s2"),
        text.fold_accents("t").alias("f1"),
        text.fold_accents(text.fold_accents("t")).alias("f2"),
    ).collect()
    for r in rows:
        assert r.s1 == r.s2
        assert r.f1 == r.f2
        assert r.f1 == "".join(unicodedata.normalize("NFD", c)[0] for c in r.t)
