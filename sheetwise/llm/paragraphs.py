"""Passages that documents share, nearly or exactly, wherever they stand in the text.

Two searches complete each other.  Runs of words that occur again exactly are found to their
true ends, whatever the text's punctuation.  Sentences and lines that occur again with small
changes are found by their similarity.  What both cover without a break makes a passage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.llm.memory import frugal
from sheetwise.llm.repeated_bytes import slide, pack_texts
from sheetwise.llm.similarity import similar_groups
from sheetwise.llm.text import LOWER, mix, window_hashes, word_hashes
from sheetwise.session import checkpoint_root, saved
from sheetwise.sources.tables import read_table

SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STOPS = np.isin(np.arange(256), list(b".!?"))
#: Single-value bands.  Unrelated sentences hardly ever share a run of five words, so one
#: value is enough to tell them apart, and two sentences at a similarity of 0.8 miss each
#: other in all four bands with a chance of 0.2**4, or one in 600.
BANDS = 4
#: Words that an anchor's hash covers.
ANCHOR = 8
#: Where a mark stands: its document, and its sentence's or first word's number there.
PLACE = np.dtype([("doc_id", np.int64), ("number", np.int32)])
SENTENCE, VARIANT, REPEAT = range(3)


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte, and the byte after the last, of each word."""
    edges = np.flatnonzero(np.diff(SPACES[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def _pieces(ends: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches between neighbouring ``ends``; those under ``least`` words join what follows
    them, up to the next longer one."""
    found, begin, last = [], 0, 0
    for end in ends.tolist():
        if end - last >= least:
            begin = last
        if end - begin >= least:
            found.append((begin, end))
            begin = end
        last = end
    return found


def sentences(text: bytes, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """First word, and the word after the last, of each sentence, and of each line's share of
    a sentence that goes over several lines.  None has fewer than ``shingle`` words."""
    begins, ends = word_places(text)
    data = np.frombuffer(text, np.uint8)
    stops = np.append(np.flatnonzero(STOPS[data[ends - 1]]) + 1, len(ends))
    lines = np.searchsorted(begins, np.flatnonzero(data == 10))
    stops, both = np.unique(stops), np.unique(np.append(stops, lines))
    found = {*_pieces(both, shingle), *(_pieces(stops, shingle) if len(both) > len(stops) else ())}
    return tuple(np.array(sorted(found), np.int64).reshape(-1, 2).T)


def _band_keys(text: bytes, hashes: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of the text's sentences, and each key's sentence.  A set of fewer than four
    shingles is similar to equal ones only, so one band serves it."""
    starts, ends = sentences(text, shingle)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    hashes = np.append(window_hashes(hashes, shingle), ~np.uint64(0))
    cuts = np.column_stack([starts, ends - shingle + 1]).ravel()
    bands = np.arange(BANDS, dtype=np.uint64)[:, None]
    lowest = np.minimum.reduceat(mix(hashes ^ bands * np.uint64(0x9E3779B97F4A7C15)), cuts, axis=1)[:, ::2]
    used = (bands == 0) | (ends - starts - shingle + 1 >= 4)
    return mix(lowest + bands)[used], np.nonzero(used)[1]


def _runs(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place in ``at``."""
    reach = 1
    while 2 * reach <= size:
        hashes = hashes[:-reach] * np.uint64(pow(0x9E3779B97F4A7C15, reach, 2**64)) + hashes[reach:]
        reach *= 2
    return mix(mix(hashes[at]) + hashes[at + size - reach])


def _anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of anchors, their hashes, and a hash of all words that a run of ``length`` words
    around each can hold.  Equal runs of ``length`` words have an anchor at the same place."""
    if len(hashes) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    size = min(ANCHOR, length)
    own, side = window_hashes(hashes, size), np.zeros(length - size, np.uint64)
    lowest = np.concatenate([side, slide(own, length - size + 1, np.minimum), side])
    at = np.flatnonzero(slide(lowest, length - size + 1, np.maximum) == own)
    # Never 0, which stands for sentences.
    return at, own[at], _runs(np.concatenate([side, hashes, side]), at, 2 * length - size) | np.uint64(1)


def _marks(docs: DataFrame, shingle: int, length: int) -> DataFrame:
    """``(key, around, doc_id, number, more)``: band keys of sentences, with 0 for ``around``, and
    anchors with their surroundings and first word.  What occurs several times among some
    neighbouring texts has one row, with its other places in ``more``, so that a passage of many
    documents sends few rows to the task that compares them."""

    def keyed(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = text or b""
        hashes = word_hashes(text.translate(LOWER).split())
        keys, owners = _band_keys(text, hashes, shingle)
        at, own, around = _anchors(hashes, length)
        return np.append(keys, own), np.append(np.zeros_like(keys), around), np.append(owners, at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                some = batch.slice(start, 512).sort_by("doc_id")
                found = [keyed(t.as_py()) for t in some.column("text")]
                keys, around, numbers = (np.concatenate(c) for c in zip(*found))
                places = np.empty(len(keys), PLACE)
                places["doc_id"] = np.repeat(some.column("doc_id").to_numpy(), [len(k) for k, _, _ in found])
                places["number"] = numbers
                order = np.lexsort((around, keys))
                keys, around, places = keys[order], around[order], places[order]
                new = _changes(keys, around)
                at = np.flatnonzero(new)
                ends = np.append(0, np.cumsum(np.diff(np.append(at, len(keys))) - 1)) * PLACE.itemsize
                more = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(places[~new].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at].view(np.int64)), pa.array(around[at].view(np.int64)), pa.array(places["doc_id"][at]),
                     pa.array(places["number"][at]), more], ["key", "around", "doc_id", "number", "more"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        frugal(run), "key long, around long, doc_id long, number int, more binary")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _shared(marks: DataFrame) -> DataFrame:
    """``(doc_id, number, kind, first)`` of the marks that occur elsewhere, too.

    A ``SENTENCE`` shares a band key.  A ``REPEAT`` is an anchor whose surroundings all stand
    further ahead, in document ``first``.  A ``VARIANT`` is the first anchor with its
    surroundings, where the same anchor has others as well; these are still to be compared.

    Marks are shuffled once and read in order, and only one is remembered at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first mark of the last group read, whether it is given out, and whether its key has variants.
        kept, given, varied = None, False, False
        for batch in batches:
            if not len(batch):
                continue
            if kept is not None:
                batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
            key, around = batch.column("key").to_numpy(), batch.column("around").to_numpy()
            places = np.empty(len(batch), PLACE)
            places["doc_id"], places["number"] = batch.column("doc_id").to_numpy(), batch.column("number").to_numpy()
            new = _changes(key, around)
            at, group = np.flatnonzero(new), np.cumsum(new) - 1
            more = batch.column("more").to_pylist()
            others = np.concatenate([places[~new], np.frombuffer(b"".join(more), PLACE)])
            of = np.concatenate([group[~new], np.repeat(group, [len(m) // PLACE.itemsize for m in more])])
            first = places[at]
            elsewhere = others != first[of]
            others, of = others[elsewhere], of[elsewhere]

            keys = np.cumsum(_changes(key[at])) - 1
            variants = np.bincount(keys) > 1
            variants[0] |= varied
            sentence = around[at] == 0
            give = np.where(sentence, np.bincount(of, minlength=len(at)) > 0, variants[keys])
            given_before, give[0] = given, give[0] and not given
            out = np.concatenate([first[give], others])
            kind = np.concatenate([np.where(sentence[give], SENTENCE, VARIANT), np.where(sentence[of], SENTENCE, REPEAT)])
            ahead = np.concatenate([first["doc_id"][give], first["doc_id"][of]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc_id"]), pa.array(out["number"]), pa.array(kind.astype(np.int32)), pa.array(ahead)],
                ["doc_id", "number", "kind", "first"])

            last = int(at[-1])
            kept = pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(last, 1) for c in ("key", "around", "doc_id", "number")), pa.array([b""], pa.binary())],
                schema=batch.schema)
            given, varied = bool(give[-1]) or given_before and len(at) == 1, bool(variants[-1])

    return marks.repartition("key").sortWithinPartitions("key", "around", "doc_id", "number").mapInArrow(
        frugal(run), "doc_id long, number int, kind int, first long")


def _read_marked(marked: DataFrame, shingle: int, length: int) -> DataFrame:
    """Stretches of the marked texts, from ``word`` up to ``word_end`` and as bytes: sentences
    have a ``text`` and a digest of its words, ``same``; runs of ``length`` words still to be compared a ``run``, and known repeats
    a ``first_doc_id``."""
    columns = ["doc_id", "word", "word_end", "begin", "end", "text", "same", "run", "first_doc_id"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]

    def stretches(text: bytes, row: dict) -> Iterator[tuple]:
        if row["numbers"]:
            starts, ends = sentences(text, shingle)
            yield from ((int(starts[n]), int(ends[n]), True, None, None) for n in row["numbers"])
        if row["anchors"]:
            hashes, size = word_hashes(text.translate(LOWER).split()), min(ANCHOR, length)
            at = np.unique(np.add.outer(np.array(row["anchors"]), np.arange(size - length, 1)))
            at = at[(at >= 0) & (at + length <= len(hashes))]
            yield from ((a, a + length, False, r, None) for a, r in zip(at.tolist(), _runs(hashes, at, length).view(np.int64).tolist()))
        begin = end = first = None
        for repeat in sorted(row["repeats"], key=lambda r: r["at"]):
            if end is None or repeat["at"] - length > end:
                if end is not None:
                    yield begin, end, False, None, first
                begin, first = repeat["at"], repeat["first"]
            end = repeat["at"]
        if end is not None:
            yield begin, end, False, None, first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = []
                for row in batch.slice(start, 64).to_pylist():
                    text = unpack(row["packed"])
                    begins, ends = word_places(text)
                    size = min(ANCHOR, length)
                    for word, word_end, is_sentence, key, first in stretches(text, row):
                        if first is not None:  # from the first anchor's surroundings to the last one's
                            word, word_end = max(0, word + size - length), min(len(begins), word_end + length)
                        begin, end = int(begins[word]), int(ends[word_end - 1])
                        own = text[begin:end] if is_sentence else None
                        same = xxhash.xxh3_128_digest(b" ".join(own.translate(LOWER).split())) if is_sentence else None
                        rows.append((row["doc_id"], word, word_end, begin, end, own, same, key, first))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    return marked.select("packed", "doc_id", "numbers", "anchors", "repeats").mapInArrow(
        frugal(run), "doc_id long, word int, word_end int, begin long, end long, text binary, same binary, run long, first_doc_id long")


def repeated_passages(spark: SparkSession, docs: DataFrame, shingle: int = 5, percent: int = 80, min_words: int = 25) -> DataFrame:
    """``(doc_id, begin, end, n_words, n_sentences, first_doc_id)``: passages of ``docs(doc_id,
    text)`` to remove, as bytes from ``begin`` up to ``end``, because they repeat what stands
    further ahead: in a document with a smaller id, or earlier in the same one.

    Every run of ``min_words`` words that occurs further ahead is part of a passage, wherever
    it begins; ASCII letters are lower-cased, and white space only parts words.  So is every
    sentence or line whose set of ``shingle``-word runs has a Jaccard similarity of ``percent``
    per cent with one further ahead, directly or over others.  What touches or overlaps, or
    has only a sentence of fewer than ``shingle`` words between two similar ones, forms one
    passage, which counts from ``min_words`` words.  ``n_sentences`` counts its similar
    sentences and lines; ``first_doc_id`` holds the original of its beginning.  Documents
    without such a passage have no row; null and empty texts and rows with a null id have
    none.  ``doc_id`` is a whole number that names a text."""
    checkpoint_root(spark)
    known = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Anchors with equal surroundings repeat the first of them as a whole; only the first ones
    # are still to be compared with each other.
    of = {kind: F.col("kind") == kind for kind in (SENTENCE, VARIANT, REPEAT)}
    marked = _shared(_marks(known, shingle, min_words)).groupBy("doc_id").agg(
        F.collect_set(F.when(of[SENTENCE], F.col("number"))).alias("numbers"),
        F.collect_set(F.when(of[VARIANT], F.col("number"))).alias("anchors"),
        F.collect_set(F.when(of[REPEAT], F.struct(F.col("number").alias("at"), "first"))).alias("repeats"))
    stretch = ["doc_id", "word", "word_end", "begin", "end"]
    found = saved(_read_marked(pack_texts(known).join(marked, "doc_id"), shingle, min_words), "stretches")

    parts = found.filter(F.col("text").isNotNull()).withColumn("id", F.format_string("%020d %010d %010d", "doc_id", "word", "word_end"))
    # Sentences of the same words are compared once, for the first of them.
    kinds = saved(parts.groupBy("same").agg(F.min("id").alias("id"), F.first("text").alias("text")), "sentences")
    groups = kinds.select("same", "id").join(similar_groups(spark, kinds, shingle, percent, bands=10, rows=3), "id").select("same", "component")
    similar = parts.select("id", "same", *stretch).join(groups, "same").filter(F.col("id") != F.col("component")).select(
        *stretch, F.split("component", " ")[0].cast("long").alias("first_doc_id"), F.lit(1).alias("sentence")).distinct()
    runs, at = found.filter(F.col("run").isNotNull()).select("run", *stretch), F.struct("doc_id", "word")
    first = runs.groupBy("run").agg(F.min(at).alias("low"), F.max(at).alias("high")).filter(F.col("low") != F.col("high"))
    exact = runs.join(first, "run").filter(at > F.col("low")).select(*stretch, F.col("low.doc_id").alias("first_doc_id")).unionByName(
        found.filter(F.col("first_doc_id").isNotNull()).select(*stretch, "first_doc_id")).withColumn("sentence", F.lit(0))

    ahead = Window.partitionBy("doc_id").orderBy("word", "word_end", "sentence")
    before = ahead.rowsBetween(Window.unboundedPreceding, -1)
    touches = (F.col("word") <= F.max("word_end").over(before)) | (F.col("sentence") == 1) & (
        F.col("word") < F.max(F.when(F.col("sentence") == 1, F.col("word_end"))).over(before) + shingle)
    return similar.unionByName(exact).withColumn("new", (~F.coalesce(touches, F.lit(False))).cast("int")).withColumn(
        "passage", F.sum("new").over(ahead)).groupBy("doc_id", "passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), (F.max("word_end") - F.min("word")).cast("long").alias("n_words"),
        F.sum("sentence").alias("n_sentences"), F.min_by("first_doc_id", F.struct("word", "word_end")).alias("first_doc_id"),
    ).filter(F.col("n_words") >= min_words).drop("passage")


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages repeated across all documents."""
    return repeated_passages(spark, read_table(spark, data_dir, "documents"))
