"""Registry, roster and name-matching jobs against brute-force Python versions."""

from __future__ import annotations

import collections
import re
import unicodedata

import duckdb
import pytest

from sheetwise.plans import faculty, names, researchers
from tests.oracle import rows_of


def fold(t):
    return None if t is None else "".join(unicodedata.normalize("NFD", c)[0] for c in t)


def lower_ascii(t):
    return None if t is None else "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)


def tidy(t):
    t = re.sub(" {2,}", " ", t)
    return t.replace(" ,", ",").replace(", ", ",")


def words(t, extra=""):
    return [p.strip() for p in re.split("[ \t\n\r" + re.escape(extra) + "]", t) if p.strip()]


def clean_key(n):
    if n is None:
        return None
    t = tidy(n)
    if t.strip() == "":
        return None
    return lower_ascii(fold(t.replace(",", " ")))


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.create_function("fold", fold, ["VARCHAR"], "VARCHAR", null_handling="special")
    con.create_function("lower_ascii", lower_ascii, ["VARCHAR"], "VARCHAR", null_handling="special")
    for t in ["staff_roster", "researcher_registry", "teaching_load", "trained_staff"]:
        con.execute(f"create view {t} as select * from '{d}/{t}.parquet'")
    return d, con


def same(df, want):
    assert sorted(rows_of(df.toPandas())) == sorted(rows_of(want))


def test_registry_keyed(spark, tables):
    d, con = tables
    same(researchers.registry_keyed(spark, d), con.execute(researchers.REGISTRY_KEYED_SQL).df())


def test_match_joined(spark, tables):
    d, con = tables
    same(researchers.researcher_match_joined(spark, d), con.execute(researchers.RESEARCHER_MATCH_JOINED_SQL).df())


def test_presence(spark, tables):
    d, con = tables
    same(researchers.researcher_presence(spark, d), con.execute(researchers.RESEARCHER_PRESENCE_SQL).df())


def test_edit_distance_link_equals_brute_force(spark, tables):
    d, con = tables
    staff = {clean_key(r[0]) for r in con.execute("select prof_name from staff_roster").fetchall()}
    reg = {clean_key(r[0]) for r in con.execute("select researcher_name from researcher_registry").fetchall()}
    staff = {k for k in staff if k and k.strip()}
    reg = {k for k in reg if k and k.strip()}

    def block(k):
        return [w for w in k.split(" ") if w][0]

    by_block = collections.defaultdict(list)
    for k in reg:
        by_block[block(k)].append(k)
    want = sorted((a, b, levenshtein(a, b)) for a in staff for b in by_block[block(a)] if levenshtein(a, b) <= 2)
    got = sorted(tuple(r) for r in researchers.name_edit_distance_link(spark, d).collect())
    assert got == want


def test_edit_distance_pairs_on_made_up_keys(spark):
    # Made-up keys, short and long, including ones shorter than k + 1.
    left = spark.createDataFrame([("b", k) for k in ["ab", "abc", "garcia", "garcya", "grcia", "x"]], "block string, key string")
    right = spark.createDataFrame([("b", k) for k in ["a", "abd", "garcia", "gracia", "zzzzzz", "xy"]], "block string, key string")
    got = sorted(tuple(r) for r in researchers.edit_distance_pairs(left, right, "block", "key", 2).select("a", "b", "distance").collect())
    lk = ["ab", "abc", "garcia", "garcya", "grcia", "x"]
    rk = ["a", "abd", "garcia", "gracia", "zzzzzz", "xy"]
    want = sorted((a, b, levenshtein(a, b)) for a in lk for b in rk if levenshtein(a, b) <= 2)
    assert got == want


def test_initials_check_equals_brute_force(spark, tables):
    d, con = tables

    def ini(t):
        return tuple(w[0].lower() for w in words(t, ","))

    ro = {tuple(r) for r in con.execute("select distinct prof_id, prof_name from staff_roster where prof_name is not null").fetchall()}
    te = collections.defaultdict(list)
    for p, n in con.execute("select distinct prof_id, prof_name from teaching_load where prof_name is not null").fetchall():
        te[p].append(n)
    want = sorted((p, a, b) for p, a in ro for b in te[p] if ini(a) and ini(a) == ini(b))
    got = sorted(tuple(r) for r in researchers.name_initials_check(spark, d).collect())
    assert got == want


def test_name_jobs_equal_python(spark, tables):
    d, con = tables
    roster = [r[0] for r in con.execute("select distinct prof_name from staff_roster where prof_name is not null").fetchall()]
    assert sorted(tuple(r) for r in names.name_tokens(spark, d).collect()) == sorted(
        (n, i, w) for n in roster for i, w in enumerate(words(n, ",")))
    assert sorted(tuple(r) for r in names.squished_names(spark, d).collect()) == sorted(
        (n, " ".join(words(n))) for n in roster)

    def pref(w):
        return "".join(c.lower() for c in w[:2])

    assert sorted(tuple(r) for r in names.name_prefix_keys(spark, d).collect()) == sorted(
        (n, "".join(pref(w) for w in words(n)), " ".join(pref(w) for w in words(n))) for n in roster)


def test_trained_staff_link_keys(spark):
    # Made-up people: the abbreviated key of "Surnames, Given" and of name parts.
    teaching = spark.createDataFrame(
        [(1, "Pérez López, Juan Pablo"), (2, "Smith, John"), (3, "Sin Coma"), (4, None), (5, " , Ana")],
        "prof_id long, prof_name string",
    )
    trained = spark.createDataFrame(
        [("ING", "MEX", "Inglés", "Juan", "Pérez", "López"), ("ING", "MEX", "Francés", "John", "Smith", None),
         ("ING", "MEX", "Alemán", "Ana", None, None)],
        "school string, campus string, language string, given_names string, paternal_surname string, maternal_surname string",
    )
    got = sorted(tuple(r) for r in faculty.trained_link(teaching, trained).collect())
    assert got == [(1, "ju pé ló", "Inglés"), (2, "jo sm", "Francés")]


def test_keys_are_compared_by_all_cores(spark):
    keys = spark.createDataFrame([("garcia", f"garcia {i:05}") for i in range(50)], "block string, key string")
    plan = researchers.edit_distance_pairs(keys, keys, "block", "key")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2
