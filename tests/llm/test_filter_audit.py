"""The filter audit against a count in plain Python; documents made up here."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from sheetwise.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string"


def fails(text: str, copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             re.search(r"[#$%&*|]", text), copy)
    return "".join(letter for letter, failed in zip("ABCDE", tests) if failed)


def audited(rows: list[tuple], good: set[int], toxic: set[int]) -> set[tuple]:
    first: dict[str, int] = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    out = set()
    for part in {lang or "" for _, _, lang in rows}:
        docs = [(i, fails(text or "", first[text or ""] < i)) for i, text, lang in rows if (lang or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                total[letter] += len(removed)
                steps.append((order, step, len(left), len(removed), sum(letter in f for _, f in docs) - len(removed),
                              sum(f == letter for _, f in docs), sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)))
        out |= {(part, *s, total[s[0][s[1] - 1]]) for s in steps}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    long = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(230)) for _ in range(6)]
    texts = [None, "", "A B", "one two", "x $ y", *long, long[0] + " #", long[1].upper(), "same " * 300, "É" * 40]
    return [(i, rng.choice(texts), rng.choice(["de", "en", None, ""])) for i in range(90)]


@pytest.mark.parametrize("descending", [False, True])
def test_equals_plain_counts(spark, tmp_path, rows, descending, monkeypatch):
    """With descending ids, every later file takes back what earlier ones counted."""
    monkeypatch.setattr(filter_audit, "TEXTS_IN_STATE", 30)
    path = str(tmp_path / "documents.parquet")
    for part in sorted(range(3), reverse=descending):
        some = [(i, text, lang, "x") for i, text, lang in rows if i // 30 == part]
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(path)
    labels = spark.createDataFrame([(i, i % 2, None if i % 3 else 1, "x") for i in [*range(0, 60), 7]] + [(None, 1, 1, "x")],
                                   "doc_id long, quality int, toxic int, n string")
    counts = filter_audit.failure_counts(spark, path, labels, batches=3)
    got = {tuple(r) for r in filter_audit.audit_orders(counts).collect()}
    assert got == audited(rows, {i for i in range(60) if i % 2}, {i for i in range(60) if i % 3 == 0})


def test_no_documents_and_repeated_rows(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none, twice = str(tmp_path / "none.parquet"), str(tmp_path / "twice.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(none)
    assert filter_audit.failure_counts(spark, none, labels).collect() == []
    # Rows that repeat an id are no copies of each other; a row without an id is a copy of none.
    spark.createDataFrame([(1, "a", "x", ""), (1, "a", "x", ""), (2, "a", "x", ""), (None, "a", "x", "")], SCHEMA).write.parquet(twice)
    assert {(r["mask"], r["n"]) for r in filter_audit.failure_counts(spark, twice, labels).collect()} == {(1, 3), (17, 1)}
