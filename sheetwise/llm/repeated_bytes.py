"""Byte strings that occur again in a corpus, found with suffix arrays.

Equal strings must meet in one task.  Every text is marked at anchors: places where a short
run of bytes has the smallest hash among its neighbours.  Any two equal strings of the wanted
length have an anchor at the same place within them, so the surroundings of equal anchors,
brought together by the anchor's hash, hold all repeats.  Anchors that occur once drop out
before any text moves.  Each shard of surroundings is then sorted by a suffix array.

The strings around an anchor are told apart by where the anchor lies in them.  All strings of
one such step share a core of bytes, so surroundings that have no core in common are not
sorted, and an anchor that very many texts hold is dealt out by its cores."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from sheetwise.llm.memory import frugal
from sheetwise.llm.suffix_array import common_prefixes, suffix_array
from sheetwise.llm.text import mix
from sheetwise.session import checkpoint_root
from sheetwise.sources.tables import read_table

#: Bytes that an anchor's hash covers, and bytes sorted at a time.
ANCHOR = 24
BLOCK = 500_000
#: Texts from which on an anchor's surroundings are dealt out by core, and cores for an anchor.
MANY = 10_000
CORES = 4
#: Surroundings that a task remembers, to tell equal ones before they are shuffled.
REMEMBERED = 50_000


def slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's anchors and their hashes; every ``length`` bytes hold one."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, reach, base = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    eight = None
    while reach < 16:
        hashes = hashes[:-reach] * np.uint64(pow(base, reach, 2**64)) + hashes[reach:]
        reach *= 2
        eight = hashes if reach == 8 else eight
    n = len(text) - ANCHOR + 1
    hashes = mix(hashes[:n] * np.uint64(pow(base, 8, 2**64)) + eight[16:16 + n])
    width = length - ANCHOR + 1
    lowest = np.concatenate([np.zeros(width - 1, np.uint64), slide(hashes, width, np.minimum), np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(slide(lowest, width, np.maximum) == hashes)
    return at, hashes[at]


def _anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """``(key, doc_id, at, tag)``: an anchor's hash and place, and a tag of its whole text.

    Of equal anchors in a text only the first has a row, with ``at`` as its complement ``~at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                some = batch.slice(start, 512)
                found = [anchors(t.as_py() or b"", length) for t in some.column("text")]
                rows = np.repeat(np.arange(len(some)), [len(at) for at, _ in found])
                keys, places = np.concatenate([k for _, k in found]).view(np.int64), np.concatenate([at for at, _ in found]).astype(np.int32)
                order = np.lexsort((places, keys, rows))
                rows, keys, places = rows[order], keys[order], places[order]
                heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[:len(rows)])
                alone = np.diff(heads, append=len(rows)) == 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[heads]), some.column("doc_id").take(pa.array(rows[heads])),
                     pa.array(np.where(alone, places[heads], ~places[heads])), some.column("tag").take(pa.array(rows[heads]))],
                    ["key", "doc_id", "at", "tag"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(frugal(run), f"key long, doc_id {kind}, at int, tag long")


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with texts compressed for a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([compress(t.as_py() or b"") for t in batch.column("text")], pa.binary())], ["doc_id", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(frugal(run), f"doc_id {kind}, packed binary")


def core_sizes(length: int) -> tuple[int, int]:
    """How far apart the cores of an anchor begin, and their bytes.

    Core ``j`` begins ``j`` steps before the anchor.  It lies in each string of ``length`` bytes
    that begins there or less than a step before."""
    step = -(-(length - ANCHOR + 1) // CORES)
    return step, length - step + 1


def _pieces(text: bytes, key: int, at: int, many: bool, length: int) -> Iterator[tuple[int, int, int]]:
    """``(key, begin, end)`` of an anchor's surroundings: all in one, or those of each core under
    a key of its own."""
    if not many:
        yield key, max(0, at + ANCHOR - length), min(len(text), at + length)
        return
    step, size = core_sizes(length)
    for j in range(CORES):
        core = at - j * step
        if core >= 0 and core + size <= len(text):
            digest = hashlib.blake2b(text[core:core + size], digest_size=8, salt=bytes([j])).digest()
            yield int.from_bytes(digest, "little", signed=True), max(0, core - step + 1), min(len(text), core + length)


def _places(text: bytes, at: int) -> Iterator[int]:
    """Places of a marked anchor: one, or for a complement all from the first on."""
    if at >= 0:
        yield at
        return
    at = ~at
    anchor = text[at:at + ANCHOR]
    while at >= 0:
        yield at
        at = text.find(anchor, at + 1)


def _surroundings(marked: DataFrame, length: int) -> DataFrame:
    """``(key, doc_id, start, lead, part)``: for each marked anchor, all bytes that a string of
    ``length`` around it can hold, and the anchor's place in them.

    Surroundings that the task has met at an earlier place are repeats.  Such a stretch has an
    empty ``part``, and its size as ``lead``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        met: dict[tuple[int, int, bytes], tuple] = {}
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                found = []
                for row, (doc, packed, marks) in enumerate(zip(
                        some.column("doc_id").to_pylist(), some.column("packed"), some.column("marks").to_pylist(), strict=True)):
                    text = unpack(packed.as_py())
                    again: list[list[int]] = []
                    for at, key, many in sorted((at, m["key"], m["many"]) for m in marks for at in _places(text, m["at"])):
                        for name, begin, end in _pieces(text, key, at, many, length):
                            part = text[begin:end]
                            place, same = (doc, begin), (name, at - begin, part)
                            if met.get(same, place) < place:
                                if again and again[-1][0] <= begin <= again[-1][1]:
                                    again[-1][1] = max(again[-1][1], end)
                                else:
                                    again.append([begin, end, key])
                            else:
                                met[same] = place
                                found.append((name, row, begin, at - begin, part))
                    # Any key will do for a known repeat; its place spreads them.
                    found += [((key ^ begin * 0x9E3779B97F4A7C1) % 2**63, row, begin, end - begin, b"") for begin, end, key in again]
                    if len(met) > REMEMBERED:
                        met.clear()
                keys, rows, starts, leads, parts = zip(*found, strict=True) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), some.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(leads, pa.int32()), pa.array(parts, pa.binary())], ["key", "doc_id", "start", "lead", "part"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "packed", "marks").mapInArrow(frugal(run), f"key long, doc_id {kind}, start long, lead int, part binary")


def shared_stretches(parts: list[bytes], keys: np.ndarray, leads: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end, within each part, of the strings whose core another part of the same key
    has too; an end of 0 if there are none."""
    step, size = core_sizes(length)
    sizes = np.array([len(p) for p in parts])
    offsets = np.cumsum(sizes) - sizes
    hashes, reach, base = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while 2 * reach <= size:
        hashes = hashes[:-reach] * np.uint64(pow(base, reach, 2**64)) + hashes[reach:]
        reach *= 2
    begin, end = sizes.copy(), np.zeros(len(parts), np.int64)
    for j in range(CORES):
        core = leads - j * step
        inside = np.flatnonzero((core >= 0) & (core + size <= sizes))
        at = offsets[inside] + core[inside]
        names = mix(mix(hashes[at]) + hashes[at + size - reach]) ^ keys[inside].view(np.uint64)
        _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        inside = inside[counts[which] > 1]
        begin[inside] = np.minimum(begin[inside], np.maximum(core[inside] - step + 1, 0))
        end[inside] = np.maximum(end[inside], np.minimum(core[inside] + length, sizes[inside]))
    return begin, end


def repeated_windows(
    parts: list[bytes], keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, leads: np.ndarray, length: int,
) -> list[tuple[int, int, int]]:
    """``(part, begin, end)``: stretches of each part that are covered by strings of ``length``
    bytes with an earlier occurrence.  ``keys`` are the parts' anchors and ``leads`` the anchors'
    places in them; ``docs`` and ``starts`` give the order of places.  An empty part stands for
    a known repeat of ``leads`` bytes.

    Equal parts are sorted once: all but the first are repeats as a whole."""
    first: dict[tuple[int, int, bytes], int] = {}
    names = list(zip(keys.tolist(), leads.tolist(), parts, strict=True))
    for i in np.lexsort((starts, docs)).tolist():
        if parts[i]:
            first.setdefault(names[i], i)
    stretches = [(i, 0, len(p) or int(leads[i])) for i, p in enumerate(parts)
                 if not p or (docs[i], starts[i]) != (docs[first[names[i]]], starts[first[names[i]]])]
    chosen = np.array(list(first.values()), np.int64)
    if not len(chosen):
        return stretches
    cut, stop = shared_stretches([parts[i] for i in chosen.tolist()], keys[chosen], leads[chosen], length)
    chosen, cut, stop = chosen[stop > 0], cut[stop > 0], stop[stop > 0]
    if not len(chosen):
        return stretches
    text = np.frombuffer(b"".join([parts[i][a:b] for i, a, b in zip(chosen.tolist(), cut.tolist(), stop.tolist(), strict=True)]), np.uint8)
    sizes = stop - cut
    owner = np.repeat(np.arange(len(chosen)), sizes)
    within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(text, length)
    shared = common_prefixes(text, order)[order]
    whole = within[order] + length <= sizes[owner[order]]
    # A start too near its part's end names no string; what sorts around it still may be equal.
    group = np.cumsum(shared < length)[whole]
    order = order[whole]
    doc, place = docs[chosen][owner[order]], (starts[chosen] + cut)[owner[order]] + within[order]
    by = np.lexsort((place, doc, group))
    head = np.append(True, group[by][1:] != group[by][:-1])
    lead = by[np.maximum.accumulate(np.where(head, np.arange(len(by)), 0))]
    again = np.sort(order[by][(doc[by] != doc[lead]) | (place[by] != place[lead])])
    if len(again):
        breaks = np.flatnonzero((np.diff(again) > 1) | (np.diff(owner[again]) > 0))
        for a, b in zip(again[np.append(0, breaks + 1)].tolist(), again[np.append(breaks, len(again) - 1)].tolist(), strict=True):
            ahead = int(cut[owner[a]])
            stretches.append((int(chosen[owner[a]]), ahead + int(within[a]), ahead + int(within[b]) + length))
    return stretches


def _sorted_shards(parts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, begin, end)``: repeated stretches, from shards of whole anchor keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(table: pa.Table) -> pa.RecordBatch:
            ranks = np.unique(table.column("doc_id").to_numpy(), return_inverse=True)[1]
            starts = table.column("start").to_numpy()
            found = repeated_windows(
                table.column("part").to_pylist(), table.column("key").to_numpy(), ranks, starts, table.column("lead").to_numpy(), length)
            rows, begin, end = np.array(found, np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays(
                [table.column("doc_id").take(pa.array(rows)).combine_chunks(), pa.array(starts[rows] + begin), pa.array(starts[rows] + end)],
                ["doc_id", "begin", "end"])

        waiting, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 2048):
                some = batch.slice(start, 2048)
                waiting.append(some)
                size += some.column("part").nbytes
                if size > BLOCK and waiting[0].column("key")[0] != some.column("key")[-1]:
                    table = pa.Table.from_batches(waiting)
                    keys = table.column("key").to_numpy()
                    cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                    if cut:
                        yield search(table.slice(0, cut))
                        waiting, size = table.slice(cut).to_batches(), table.slice(cut).column("part").nbytes
        if waiting:
            yield search(pa.Table.from_batches(waiting))

    kind = parts.schema["doc_id"].dataType.simpleString()
    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(frugal(run), f"doc_id {kind}, begin long, end long")


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = 100, packed: DataFrame | None = None) -> DataFrame:
    """``(doc_id, spans)``: the stretches of each text's UTF-8 bytes that are covered by
    strings of ``length`` bytes which also start earlier: in a document with a smaller id, or
    further ahead in the same one.  ``spans`` is a sorted array of ``begin`` and ``end`` that
    neither touch nor overlap; documents without repeats have no row.

    ``doc_id`` names a text: rows that repeat an id must repeat its text, and do not count as
    copies of each other.  Null texts are empty.  Rows with a null id are not compared.  Of
    many copies of a text only the first is searched.  A caller that joins the result with
    ``packed``, the ``pack_texts`` of all documents with an id, passes it on, so that Spark
    shuffles the texts once for both."""
    checkpoint_root(spark)
    known = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    packed = pack_texts(known) if packed is None else packed
    digests = known.select("doc_id", F.octet_length("text").alias("size"), F.sha2(F.col("text").cast("binary"), 256).alias("digest")).filter(
        F.col("size") >= length)
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter(F.col("first") != F.col("last"))
    copies = digests.join(first, "digest").filter(F.col("doc_id") > F.col("first")).select("doc_id", "size").distinct().checkpoint()

    # 48 bits tell texts apart; an anchor counts if two texts, or two places in one, share it.
    tag = F.shiftrightunsigned(F.xxhash64("text"), 16)
    table = _anchor_table(known.select("doc_id", F.col("text").cast("binary").alias("text"), tag.alias("tag")), length)
    same, place = Window.partitionBy("key"), F.struct("tag", "at")
    shared = table.select(
        "*", F.min(place).over(same).alias("low"), F.max(place).over(same).alias("high"), F.min("at").over(same).alias("least"),
        (F.count("at").over(same) > MANY).alias("many")).filter((F.col("low") != F.col("high")) | (F.col("least") < 0))
    marks = shared.groupBy("doc_id").agg(F.collect_set(F.struct("key", "at", "many")).alias("marks")).join(copies, "doc_id", "left_anti")
    parts = _surroundings(packed.join(marks, "doc_id"), length)
    found = _sorted_shards(parts, length).unionByName(
        copies.select("doc_id", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end")))

    # Stretches that touch or overlap become one.
    ahead = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    islands = found.withColumn("new", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int")).withColumn(
        "island", F.sum("new").over(ahead)).groupBy("doc_id", "island").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return islands.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def without_spans(text: bytes, spans: list[dict] | None) -> bytes:
    """The text's bytes outside its spans."""
    edges = [0, *(e for s in spans or () for e in (s["begin"], s["end"])), len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs``, all columns and rows, with the spans cut out of ``text``, and ``__cut``: whether
    there were any.  What a cut leaves of a character goes too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column("text").to_pylist(), batch.column("__spans").to_pylist()
            left = [without_spans((t or "").encode(), c).decode("utf-8", "ignore") if c else t for t, c in zip(texts, cuts, strict=True)]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(left, pa.string()))
            yield batch.set_column(batch.num_columns - 1, "__cut", pa.array([c is not None for c in cuts], pa.bool_()))

    found = spans.select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    joined = docs.join(found, F.col("doc_id") == F.col("__id"), "left").drop("__id")
    return joined.mapInArrow(frugal(run), StructType([*docs.schema.fields, StructField("__cut", BooleanType())]))


def _describe(joined: DataFrame) -> DataFrame:
    """Sizes and a digest of what the spans leave of each packed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, spans in zip(batch.column("packed"), batch.column("spans").to_pylist(), strict=True):
                text = unpack(packed.as_py())
                left = without_spans(text, spans)
                rows.append((len(text), len(text) - len(left), len(spans or ()), hashlib.sha256(left).hexdigest()))
            n_bytes, n_removed, n_spans, digests = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "packed", "spans").mapInArrow(
        frugal(run), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeats of 100 bytes and more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The same filter as Spark derives for an inner join, so both joins share one shuffle.
    packed = pack_texts(docs.filter(F.col("doc_id").isNotNull())).filter(F.col("doc_id").isNotNull())
    spans = repeated_spans(spark, docs, packed=packed)
    unnamed = pack_texts(docs.filter(F.col("doc_id").isNull())).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return _describe(packed.join(spans, "doc_id", "left").unionByName(unnamed))
