"""Linking texts whose sets of word shingles nearly agree, without comparing all pairs.

Texts with equal sets form a class, and only classes are compared.  A class's sketch is cut
into bands; classes that agree in a band are candidates.  In every bucket the class with most
candidates leads, and the others are first compared with it alone.  What the leaders leave
open is then compared in blocks of bounded size, inside the tasks, so no table of all pairs
ever forms and no candidate is left out.  Every link is confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.text import mix, shingles
from sheetwise.operators.components import connected_components
from sheetwise.session import checkpoint_root

#: Shingles hashed at a time, and classes in a block of the last comparison.
SHINGLES_AT_ONCE = 16_384
CLASSES_IN_BLOCK = 256
COLUMNS_AT_ONCE = 8_192


def min_max_bands(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Keys of ``bands`` bands of ``rows`` values each, a row for each set; bands is even.

    The sets follow each other in ``hashes``, from ``starts`` on; several together have at most
    ``SHINGLES_AT_ONCE``.  Each permutation gives two values, its smallest and its largest hash,
    so half as many permutations are needed.  Both match between two sets with their Jaccard
    similarity."""
    n = bands * rows // 2
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    scale, shift = seeds[:n, None] | np.uint64(1), seeds[n:, None]
    low, high = np.full((n, len(starts)), ~np.uint64(0)), np.zeros((n, len(starts)), np.uint64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        permuted = hashes[None, at:at + SHINGLES_AT_ONCE] * scale + shift
        np.minimum(low, np.minimum.reduceat(permuted, starts, axis=1), out=low)
        np.maximum(high, np.maximum.reduceat(permuted, starts, axis=1), out=high)
    keys = np.arange(bands, dtype=np.uint64)[:, None]
    for column in np.concatenate([low, high]).reshape(bands, rows, -1).swapaxes(0, 1):
        keys = mix(keys ^ column) + column
    return keys.T.view(np.int64)


def all_bands(sets: Iterator[np.ndarray], bands: int, rows: int) -> Iterator[np.ndarray | None]:
    """Each set's band keys, None for an empty one.  Small sets are hashed together."""

    def keys() -> Iterator[np.ndarray | None]:
        full = [s for s in waiting if len(s)]
        starts = np.cumsum([0, *map(len, full[:-1])])
        found = iter(min_max_bands(np.concatenate(full), starts, bands, rows) if full else ())
        return (next(found) if len(s) else None for s in waiting)

    waiting, size = [], 0
    for one in sets:
        if waiting and size + len(one) > SHINGLES_AT_ONCE:
            yield from keys()
            waiting, size = [], 0
        waiting.append(one)
        size += len(one)
    yield from keys()


def sketch(texts: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """``(id, n_shingles, same, bands)`` of ``texts(id, text)``: the size of the shingle set,
    a digest that equal sets share, and the band keys.  Empty sets have neither."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same = [], []

            def sets() -> Iterator[np.ndarray]:
                for text in batch.column("text"):
                    found = shingles(text.as_py(), shingle)
                    sizes.append(len(found))
                    same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                    yield found

            keys = list(all_bands(sets(), bands, rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "same", "bands"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"id {kind}, n_shingles long, same binary, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs(leader, member)`` whose shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lead = None, np.empty(0)
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                if one != last:
                    last, lead = one, shingles(one, shingle)
                found = shingles(other, shingle)
                both = len(np.intersect1d(lead, found, assume_unique=True))
                keep.append(100 * both >= percent * (len(lead) + len(found) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["leader"].dataType.simpleString()
    members = texts.select(F.col("id").alias("member"), F.col("text").alias("b"))
    leaders = texts.select(F.col("id").alias("leader"), F.col("text").alias("a"))
    return pairs.join(members, "member").join(leaders, "leader").select(
        F.col("leader").alias("src"), F.col("member").alias("dst"), "a", "b").mapInArrow(run, f"src {kind}, dst {kind}")


def _links_in_block(sets: list[np.ndarray], parts: list, percent: int) -> list[tuple[int, int]]:
    """Pairs of places in ``sets`` that are similar enough and join different ``parts``; of
    several links between the same parts, one."""
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    renumbered = np.cumsum(counts > 1) - 1
    columns, owner = renumbered[columns[shared]], owner[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [at, at + COLUMNS_AT_ONCE])
        block = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        block[owner[a:b], columns[a:b] - at] = 1
        both += block @ block.T
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    root = {p: p for p in parts}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    links = []
    for i, j in np.argwhere(np.triu(similar, 1)).tolist():
        if (p := find(parts[i])) != (q := find(parts[j])):
            root[q] = p
            links.append((i, j))
    return links


def _compare_rest(pairs: DataFrame, parts: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between members of the same leader that no component joins yet.

    The members of a leader are dealt to blocks; every two blocks meet in one group, whose
    size is bounded.  Leaders whose members are all joined drop out first."""
    joined = pairs.select("leader", "member").join(
        parts.select(F.col("node").alias("member"), F.col("component")), "member", "left").withColumn(
        "part", F.coalesce("component", "member"))
    open_leaders = joined.groupBy("leader").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high")).filter(
        F.col("low") != F.col("high")).select("leader", F.ceil(F.col("n") / CLASSES_IN_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    dealt = joined.join(open_leaders, "leader").select("leader", "member", "part", "blocks", own.alias("own")).select(
        "leader", "member", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own").select(
        "leader", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "member", "part")

    def run(group: pa.Table) -> pa.Table:
        sets = [shingles(t, shingle) for t in group.column("text").to_pylist()]
        links = _links_in_block(sets, group.column("part").to_pylist(), percent)
        ids = group.column("member")
        return pa.table({"src": ids.take(pa.array([i for i, _ in links], pa.int64())), "dst": ids.take(pa.array([j for _, j in links], pa.int64()))})

    kind = pairs.schema["leader"].dataType.simpleString()
    return dealt.join(texts.select(F.col("id").alias("member"), "text"), "member").groupBy("leader", "x", "y").applyInArrow(
        run, f"src {kind}, dst {kind}")


def similar_groups(
    spark: SparkSession, texts: DataFrame, shingle: int, percent: int = 80, bands: int = 28, rows: int = 5,
) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``texts(id, text)``: the smallest id
    reachable over links between texts whose shingle sets have a Jaccard similarity of at
    least ``percent`` per cent.

    Two texts at 80 per cent share no band with a chance of 1 in 70,000 at the default
    settings; more similar ones, less.  Texts with no words, null ones among them, and rows
    with a null id link with nothing.  Repeated rows get the same answer each.

    Many copies of one text cost one class.  A leader with many members is a join key that can
    be split.  Sketches, candidates and links go to the shared checkpoint folder."""
    checkpoint_root(spark)
    sketches = sketch(texts, shingle, bands, rows).checkpoint()
    classes = sketches.filter(F.col("same").isNotNull() & F.col("id").isNotNull()).groupBy("same").agg(
        F.min("id").alias("member"), F.first("bands").alias("bands"))
    buckets = classes.select("member", F.explode("bands").alias("key"))
    crowded = buckets.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    members = buckets.join(crowded, "key").checkpoint()
    degree = members.groupBy("member").agg(F.sum("n").alias("degree"))
    leaders = members.join(degree, "member").groupBy("key").agg(F.max(F.struct("degree", "member")).alias("top")).select(
        "key", F.col("top.member").alias("leader"))
    pairs = members.join(leaders, "key").filter(F.col("member") != F.col("leader")).select("leader", "member").distinct().checkpoint()
    needed = pairs.select(F.explode(F.array("leader", "member")).alias("id")).distinct()
    candidates = texts.select("id", F.col("text").cast("binary").alias("text")).join(needed, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    links = _confirm(pairs, candidates, shingle, percent).checkpoint()
    parts = connected_components(spark, links)
    more = _compare_rest(pairs, parts, candidates, shingle, percent).checkpoint()
    if not more.isEmpty():
        parts = connected_components(spark, more.unionByName(parts.select(F.col("node").alias("src"), F.col("component").alias("dst"))))
    component = classes.select("same", "member").join(
        parts.select(F.col("node").alias("member"), "component"), "member", "left").select(
        "same", F.coalesce("component", "member").alias("component"))
    return sketches.select("id", "n_shingles", "same").join(component, "same", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
