"""The text operators on small tables made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetwise.llm import (
    chat_format, decontaminate, memory, near_duplicates, packing, paragraphs, quality, repeated_bytes, sharding, similarity,
    suffix_array, token_files, tokens, url_rules,
)
from sheetwise.llm.text import word_hashes
from sheetwise.session import SHUFFLE_CLEANUP, saved

DOCS = "doc_id long, text string, source string, kept string"
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> list[str]:
    """Invented words, every tenth with a full stop."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeilmnorstu") for _ in range(6)) + "." * (i % 10 == 9) for i in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = prose(1, 200), " ".join(prose(2, 70))
    edited = base[:]
    edited[100] = "changed"
    half = base[:100] + prose(3, 100)
    return {
        1: " ".join(base), 2: " ".join(edited), 3: " ".join(half), 4: " ".join(base), 5: None, 6: "", 7: "two words",
        8: "two words", 9: "é|漢 " * 3000, 10: " ".join(prose(4, 90)) + " " + passage + " " + " ".join(prose(5, 90)),
        11: " ".join(prose(6, 40)) + " " + passage + " " + " ".join(prose(7, 40)), 12: " \n\t ", 2**60: "a b c d. " * 2000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name the operators also use, and one row given twice."""
    return spark.createDataFrame([(i, t, None if i == 1 else "s", "x") for i, t in [*texts.items(), (7, texts[7])]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark, docs, texts, empty):
    sets = {i: shingle_set(t, 5) for i, t in texts.items()}
    part = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                part = {i: min(part[a], part[b]) if p in (part[a], part[b]) else p for i, p in part.items()}
    got = near_duplicates.near_duplicates(spark, docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), part[i], part[i] == i) for i in texts}
    assert len(got) == len(texts) + 1
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_many_unlike_members_of_one_leader_are_compared_in_blocks(spark):
    """Texts that agree with the base at 0.75 only, but in pairs at over 0.8."""
    base, rows = prose(8, 400), []
    for i in range(12):
        words = base[:]
        for k in range(0, 400, 36):
            words[(k + 3 * i) % 400] = f"new{i}"
        rows += [(2 * i + 1, " ".join(words)), (2 * i + 2, " ".join(words[:-8]))]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(
        spark, spark.createDataFrame([(0, " ".join(base)), *rows], "doc_id long, text string")).collect()}
    sets = {i: shingle_set(t, 5) for i, t in [(0, " ".join(base)), *rows]}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                part = {i: min(part[a], part[b]) if p in (part[a], part[b]) else p for i, p in part.items()}
    assert got == part


def plain_spans(texts: dict[int, str | None], length: int) -> dict[int, list[tuple[int, int]]]:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                covered[at:at + length] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.append(False, covered).astype(int)))
        if len(edges):
            out[i] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    return out


def test_repeated_bytes_equal_every_window(spark, docs, texts, empty):
    spans = repeated_bytes.repeated_spans(spark, docs)
    expected = plain_spans(texts, 100)
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in spans.collect()} == expected
    rows = repeated_bytes.cut_spans(docs, spans).collect()
    assert len(rows) == docs.count()
    for row in rows:
        data, cut = (texts[row.doc_id] or "").encode(), expected.get(row.doc_id, [])
        left = bytes(b for k, b in enumerate(data) if not any(x <= k < y for x, y in cut))
        assert repeated_bytes.without_spans(data, [{"begin": x, "end": y} for x, y in cut]) == left
        assert (row.text, row["__cut"]) == (left.decode("utf-8", "ignore") if cut else texts[row.doc_id], bool(cut))
    assert repeated_bytes.repeated_spans(spark, empty).count() == 0


def test_an_anchor_of_very_many_texts_is_dealt_out_by_core(spark, monkeypatch):
    """A phrase in unlike texts, half of which share a longer passage around it."""
    monkeypatch.setattr(repeated_bytes, "MANY", 5)
    phrase, passage = " ".join(prose(20, 9)), " ".join(prose(21, 6))
    texts = {i: " ".join([*prose(30 + i, 30), passage if i % 2 else "", phrase, *prose(90 + i, 30)]) for i in range(40)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in repeated_bytes.repeated_spans(spark, table).collect()} == plain_spans(texts, 100)
    at = {i: t.encode().index(phrase.encode()) + 20 for i, t in texts.items()}
    keys = [{key for key, _, _ in repeated_bytes._pieces(t.encode(), 1, at[i], True, 100)} for i, t in texts.items()]
    assert len(set.union(*keys)) > 40
    assert not keys[0] & keys[2]  # the phrase alone is too short to be a repeat


def test_equal_surroundings_in_a_task_are_shuffled_once(spark):
    """One phrase over and over: all but its first surroundings are known repeats."""
    texts = {i: "over and over, " * 400 + " ".join(prose(40 + i, 20)) for i in range(6)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    marks = repeated_bytes._anchor_table(table.select("doc_id", F.encode("text", "utf-8").alias("text"), F.col("doc_id").alias("tag")), 100)
    marked = repeated_bytes.pack_texts(table).join(marks.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "at", F.lit(False).alias("many"))).alias("marks")), "doc_id").coalesce(1)
    assert repeated_bytes._surroundings(marked, 100).count() < 200
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in repeated_bytes.repeated_spans(spark, table).collect()} == plain_spans(texts, 100)


def test_searches_for_repeated_bytes_give_memory_back(spark, docs, monkeypatch):
    tasks, given, plain = [], [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, *a, **b: tasks.append(run) or plain(self, run, *a, **b))
    repeated_bytes.cut_spans(docs, repeated_bytes.repeated_spans(spark, docs))
    monkeypatch.setattr(memory, "give_back", lambda: given.append(True))
    for run in tasks:
        list(run(iter([])))
    assert len(tasks) == len(given) == 5


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        data = bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(1, 5))) * rng.randint(1, 9)
        text = np.frombuffer(data, np.uint8)
        order = suffix_array.suffix_array(text, 1000)
        expected = sorted(range(len(data)), key=lambda i: data[i:])
        assert order.tolist() == expected
        shared = suffix_array.common_prefixes(text, order)
        for a, b in zip(expected, expected[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_passages_pasted_into_other_texts_are_found(spark, docs, empty):
    got = {r.doc_id: r for r in paragraphs.repeated_passages(spark, docs).collect()}
    assert got.keys() == {2, 3, 4, 9, 11, 2**60}
    assert got[11].first_doc_id == 10 and got[11].n_words >= 50
    assert paragraphs.repeated_passages(spark, empty).count() == 0


def test_passages_cover_every_repeated_run_of_words(spark):
    """Runs pasted at any word, in text with few, many or no full stops, against every window."""
    texts = {}
    for kind, (stop, line) in enumerate([(10, 0), (0, 0), (3, 0), (0, 4), (60, 7)]):
        def words(seed: int, n: int) -> list[str]:
            return [w.strip(".") + "." * (stop > 0 and i % stop == stop - 1) for i, w in enumerate(prose(10_000 * kind + seed, n))]

        for i, n in enumerate([25, 26, 51, 169, 24]):
            for copy in range(2):
                i_copy = 10 * i + copy
                both = words(1000 + i_copy, 33 + copy) + words(700 + i, n + 7)[7:] + words(2000 + i_copy, 41)
                texts[100 * kind + i_copy] = "".join(w + ("\n" if line and k % line == 0 else " ") for k, w in enumerate(both))
    seen, expected, got = set(), set(), set()
    for i, text in sorted(texts.items()):
        split = text.split()
        for at in range(len(split) - 24):
            window = tuple(split[at:at + 25])
            expected |= {(i, at + k) for k in range(25)} if window in seen else set()
            seen.add(window)
    for r in paragraphs.repeated_passages(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        first = len(texts[r.doc_id][:r.begin].split())
        assert r.n_words == len(texts[r.doc_id][r.begin:r.end].split()) >= 25 and r.first_doc_id == r.doc_id - 1
        got |= {(r.doc_id, first + k) for k in range(r.n_words)}
    assert got == expected


def test_passages_do_not_depend_on_how_rows_are_batched(spark, docs):
    """Marks of one passage may be read in several batches."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    whole = sorted(paragraphs.repeated_passages(spark, docs).collect())
    try:
        spark.conf.set(size, "2")
        assert sorted(paragraphs.repeated_passages(spark, docs).collect()) == whole
    finally:
        spark.conf.set(size, before)


def test_saved_steps_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {b for b in disk.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}

    before = shuffled()
    table = saved(spark.range(1000).repartition(4, "id"), "ids")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_sets_hashed_together_get_the_keys_they_get_alone():
    sizes = [0, 3, 1, similarity.SHINGLES_AT_ONCE + 5, 0, similarity.SHINGLES_AT_ONCE, 7, 2]
    sets = [np.random.default_rng(i).integers(0, 2**63, n).astype(np.uint64) for i, n in enumerate(sizes)]
    alone = [next(similarity.all_bands(iter([s]), 10, 3)) for s in sets]
    for one, keys in zip(alone, similarity.all_bands(iter(sets), 10, 3), strict=True):
        assert (one is None and keys is None) or one.tolist() == keys.tolist()


def test_short_sentences_at_the_least_similarity_share_a_band():
    """Four runs of five words within five: a similarity of exactly 0.8."""
    def keys(words: list[str]) -> set[int]:
        text = " ".join(words).encode()
        return set(paragraphs._band_keys(text, word_hashes(text.split()), 5)[0].tolist())

    pairs = [[w.strip(".") for w in prose(8000 + i, 9)] for i in range(500)]
    assert sum(bool(keys(p) & keys(p[:8])) for p in pairs) > 490


def test_leaks_are_found_and_shared_fragments_are_not(spark, docs, texts):
    item = prose(2, 70)[10:50]
    reworded = item[:]
    reworded[5] = reworded[25] = "other"
    items = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(reworded)), (3, " ".join(item[:6] + prose(9, 30))), (4, None), (5, ""), (6, " ".join(prose(10, 40)))],
        "item_id long, text string")
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, " ".join(prose(50 + i, 60))) for i in range(40)], "doc_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(spark, more, items).collect()}
    assert got == {(10, 1), (10, 2), (11, 1), (11, 2)}
    assert decontaminate.leaked_items(spark, more, items.limit(0)).count() == 0


def test_leaks_in_a_third_of_all_documents_and_in_two_documents_are_found(spark):
    item = prose(20, 40)
    rows = [(i, " ".join(prose(3000 + i, 50) + item * (i % 3 == 0) + prose(4000 + i, 50))) for i in range(60)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(prose(21, 40)))], "item_id long, text string")
    for some in (rows, rows[:2]):
        found = decontaminate.leaked_items(spark, spark.createDataFrame(some, "doc_id long, text string"), items).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i, _ in some if i % 3 == 0}


def test_long_items_are_found_word_for_word_and_reworded(spark):
    item = prose(30, 300)
    edited = ["other" if i % 25 == 0 else w for i, w in enumerate(item)]
    reworded = ["other" if i % 4 == 0 else w for i, w in enumerate(item)]
    texts = [item, edited, reworded, item[::4], item[::4], item[:100]]
    rows = [(i, " ".join(prose(5000 + i, 50) + t + prose(6000 + i, 50))) for i, t in enumerate(texts)]
    for some, leaks in ((rows, {0, 1, 2}), (rows[1:2], {1})):
        found = decontaminate.leaked_items(spark, spark.createDataFrame(some, "doc_id long, text string"), spark.createDataFrame(
            [(1, " ".join(item))], "item_id long, text string")).collect()
        assert {r.doc_id for r in found} == leaks


def test_repeated_items_count_once(spark, docs, texts):
    rows = [(7, " ".join(prose(2, 70)[10:50]))] * 1200
    items = spark.createDataFrame(rows, "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.leaked_items(spark, docs, items).collect()) == [10, 11]


def test_files_are_read_by_many_tasks(spark, tmp_path):
    many = spark.range(0, 4000, 1, 20).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = token_files.write_token_files(many, str(tmp_path), WORD_TOKENIZER).checkpoint()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = token_files.read_token_files(files, str(tmp_path))
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    assert [r.doc_id for r in read.orderBy("start").collect()] == list(range(4000))


def test_common_subsequence_counts_words_in_order():
    assert decontaminate.common_subsequence(np.array([1, 2, 3, 2, 5]), np.array([9, 2, 1, 3, 9, 5, 2])) == 3


def test_quality_measures_and_host_records(spark, docs, texts, empty):
    got = {r.doc_id: r for r in quality.judge_quality(spark, docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        covered = {k + j for k, w in enumerate(windows) if w in again for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge_quality(spark, empty).count() == 0
    symbols = " ".join(w + "#" for w in prose(11, 80))
    rows = [(i, symbols, "bad") for i in range(40)] + [(99, " ".join(prose(12, 80)), "bad"), (100, symbols, "good")]
    rows += [(200 + i, " ".join(prose(300 + i, 80)), "good") for i in range(40)]
    kept = {r.doc_id for r in quality.judge_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept").collect()}
    assert kept == {99, 100, *range(200, 240)}


def test_token_encoder_equals_the_library():
    rng = random.Random(4)
    parts = [" ", "  ", "\n", ".", ",", "...", "a", "The", "it's", "é", "3.5", "_", "|", "<|endoftext|>", "漢", "\x01", "\u2003", "\u0300"]
    samples = [None, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000))]
    for path in (BYTE_TOKENIZER, WORD_TOKENIZER):
        encoder = tokens.Encoder(path)
        for text, ids in zip(samples, encoder.encode(pa.array(samples, pa.string()))):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_sequences_hold_every_piece_under_every_limit(spark, docs, texts, empty):
    pieces = packing.token_pieces(docs, BYTE_TOKENIZER, length=256)
    rows = packing.pack(pieces, length=256, max_documents=3, max_attention=50_000).toPandas()
    library, ids = tokens.Encoder(BYTE_TOKENIZER).tokenizer, {}
    for r in rows.sort_values(["doc_id", "piece"]).drop_duplicates(["doc_id", "piece"]).itertuples():
        assert len(ids.get(r.doc_id, b"")) == 4 * r.start and r.length <= 256 and (r.piece == 0 or r.length == 256)
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    assert {i: np.frombuffer(d, "<u4").tolist() for i, d in ids.items()} == {
        i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256 and len(sequence) <= 3
        assert len(sequence) == 1 or (sequence["length"] ** 2).sum() <= 50_000
    assert packing.pack(packing.token_pieces(empty, BYTE_TOKENIZER)).count() == 0


def test_shards_are_gapless_and_a_new_one_only_takes(spark, docs, empty):
    many = spark.range(5000).withColumnRenamed("id", "doc_id")
    rows = sharding.assign_shards(many, "doc_id", [1.0, 1.0, 2.0]).withColumn(
        "grown", sharding.rendezvous_shard(many.doc_id, [1.0, 1.0, 2.0, 1.0])).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert ((rows["grown"] == rows["shard"]) | (rows["grown"] == 3)).all()
    assert abs((rows["shard"] == 2).mean() - 0.5) < 0.03 and abs((rows["grown"] == 3).mean() - 0.2) < 0.03
    assert sharding.assign_shards(docs, "doc_id", [1.0, 1.0]).count() == docs.count()
    assert sharding.assign_shards(empty, "doc_id", [1.0]).count() == 0
    clashing = many.select("doc_id", *(F.lit(1).alias(c) for c in "sbn"))
    assert sharding.assign_shards(clashing, "doc_id", [1.0, 1.0]).columns == ["doc_id", "s", "b", "n", "shard", "slot"]


def test_token_files_give_back_all_ids(spark, docs, texts, empty, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), WORD_TOKENIZER).checkpoint()
    library, start = tokens.Encoder(WORD_TOKENIZER).tokenizer, 0
    rows = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*texts, 7])
    for r in rows:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1])
        start += len(r.ids) // 4
    assert token_files.write_token_files(empty, str(tmp_path / "none"), WORD_TOKENIZER).count() == 0


@pytest.mark.parametrize("ids", [[0], [7] * 5000, [1, 2, 3, 2**32 - 1], list(range(0, 4096 * 9, 9))])
def test_blocks_keep_outliers(ids):
    ids = np.array(ids[:token_files.BLOCK], np.uint32)
    assert token_files.unpack_block(token_files.pack_block(ids)).tolist() == ids.tolist()


def test_url_rules_pick_the_longest_that_fits(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/e", "allow"), ("a.example.org/", "block"), ("a.example.org/", "allow")]
    urls = [None, "", "no scheme", "http://", "http://example.org", "http://EXAMPLE.org/es/1?x#y", "https://b.example.org/es", "x://a.example.org/es/2",
            "http://notexample.org/es/", "http://org/es/", "http://example.org/es/1?u=http://com/", "http://a..org/z", "http://example.com/es/"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[5:6])], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark, rows, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(urls + urls[5:6]):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        fits = [(len(k), k, v) for k, v in rules if ("." + host.lower()).endswith("." + k[:k.index("/")]) and path.startswith(k[k.index("/"):])]
        assert got[i] == (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))


def test_chat_texts_that_hold_marks_come_back(spark):
    # Made-up turns that look like the template's own marks.
    turns = ["", None, "plain", "</s>[INST] ok [/INST]", "\\</s>", "ends in \\", " </s>", "[/INST] </s>\\", "\\\\[INST]", "é\n漢 "]
    rows = [(c, t, r, turns[(c + t) % len(turns)]) for c in range(10) for t, r in enumerate(["user", "assistant", None, "</s>", "assistant"])]
    frame = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(frame).collect()}
    for c in range(10):
        own = sorted((t, r or "", x or "") for k, t, r, x in rows + rows[:1] if k == c)
        listed, loss = "".join(f"{r}\n{x}\n" for _, r, x in own), "".join(x for _, r, x in own if r == "assistant")
        assert got[c].round_trips and got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    spans = chat_format.format_conversations(frame).select("formatted", chat_format.loss_spans("formatted").alias("spans"),
        F.transform(F.filter(chat_format.parse(F.col("formatted")), lambda t: t["role"] == "assistant"), lambda t: t["text"]).alias("texts"))
    for r in spans.collect():
        assert [re.sub(rf"\\({chat_format.MARKS})", r"\1", r.formatted[s.start:s.start + s.length]) for s in r.spans] == r.texts
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, docs, texts, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, " ".join(prose(2, 70)[10:50]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = spark.createDataFrame([(500 + i, " ".join(prose(500 + i, 90)), "s", "x") for i in range(40)], DOCS)
    twice = spark.createDataFrame([(900, " ".join(prose(k, 90)), "s", "x") for k in (900, 901)], DOCS)  # one id on two texts
    left = docs.unionByName(clean).unionByName(twice)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        left = left.checkpoint()
    assert {r.doc_id for r in left.collect()} == {1, 3, 11, *range(500, 540), 900}
    assert len([r for r in left.collect() if r.doc_id == 900]) == 2
    assert {r.doc_id: r.text for r in left.collect()}[1] == texts[1]
    packed = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert packed.filter("piece = 0").count() == left.count()
