"""How document filters interact: what each would remove first, again, alone or wrongly.

The documents stream in as micro-batches.  For every distinct text the stream keeps the
smallest id seen so far, because a text is a copy only if a smaller id has it too.  When a
smaller id arrives, the former one turns into a copy: its earlier count is taken back and
counted again as a failure.  What is left at the end is, for each part of the corpus, the number
of documents that fail each set of filters, and every order of the filters follows from that."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sheetwise.session import scratch_path
from sheetwise.sources.tables import read_table

#: Filters by letter, as bits: short, repetitive, many capitals, markup signs, copy of an earlier text.
BITS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = BITS["E"]
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"
#: Bytes that continue a code point.
FOLLOWING = bytes(range(0x80, 0xC0))
#: Distinct texts that share a state, about; it bounds what a task holds at once.
TEXTS_IN_STATE = 2_000

COUNTED = "part string, mask int, good boolean, toxic boolean"


def failures(text: bytes) -> int:
    """The filters that a text fails by itself, as bits."""
    words = text.split()
    points = len(text.translate(None, FOLLOWING))
    return (
        BITS["A"] * (len(words) < 200)
        + BITS["B"] * (100 * len(set(words)) < 50 * len(words))
        + BITS["C"] * (100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * points)
        + BITS["D"] * (len(text.translate(None, SIGNS)) < len(text))
    )


def _judged(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask, same)``; ``same`` is a digest that equal texts share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, same = [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                masks.append(failures(text))
                same.append(xxhash.xxh3_128_digest(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(same, pa.binary())],
                ["doc_id", "part", "mask", "same"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, part string, mask int, same binary")


def _split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """``rows`` into those with the smallest id of their text, and copies of these."""
    first = rows["doc_id"] == rows.groupby("same")["doc_id"].transform("min")
    return rows[first], rows[~first]


def _counts(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["part", "mask", "good", "toxic"], as_index=False)["n"].sum()


def _combined(rows: DataFrame, states: int) -> DataFrame:
    """Rows that may be the first of their text, at most one for each text, part and task, with
    the ``state`` that knows the text; and counts of the others, which have no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows, settled = None, []
        for batch in batches:
            new = batch.to_pandas().assign(n=1)
            settled.append(new[new["doc_id"].isna()])
            new = new[new["doc_id"].notna()].astype({"doc_id": "int64"})
            open_rows, copies = _split(new if open_rows is None else pd.concat([open_rows, new]))
            settled = [_counts(pd.concat([*settled, copies.assign(mask=copies["mask"] | COPY)]))]
        if open_rows is None:
            return
        keys = ["same", "doc_id", "part", "mask", "good", "toxic"]
        open_rows = open_rows.groupby(keys, as_index=False)["n"].sum()
        spread = np.array([int.from_bytes(x[:7], "little") % states for x in open_rows["same"]], "int32")
        rest = settled[0].assign(same=None, doc_id=0)
        rest["state"] = np.arange(len(rest), dtype="int32") % states
        out = pd.concat([x for x in (open_rows.assign(state=spread), rest) if len(x)] or [rest])
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[c], t) for c, t in (("state", pa.int32()), ("same", pa.binary()), ("doc_id", pa.int64()), ("part", pa.string()),
                                             ("mask", pa.int32()), ("good", pa.bool_()), ("toxic", pa.bool_()), ("n", pa.int64()))],
            ["state", "same", "doc_id", "part", "mask", "good", "toxic", "n"])

    return rows.mapInArrow(run, f"state int, same binary, doc_id long, {COUNTED}, n long")


STATE = ["same", "doc_id", "part", "mask", "good", "toxic", "n"]


def _retract(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts that new rows bring, and the new smallest ids."""
    new = pd.concat(list(frames), ignore_index=True)
    known = new["same"].notna()
    settled, new = new[~known], new[known].assign(old=0)
    old = pd.DataFrame(dict(zip(STATE, state.get))) if state.exists else new.iloc[:0][STATE]
    changes = [settled]
    if len(new):
        first, copies = _split(pd.concat([old.assign(old=1), new], ignore_index=True) if len(old) else new)
        back = copies[copies["old"] == 1]
        changes += [first[first["old"] == 0], copies.assign(mask=copies["mask"] | COPY), back.assign(n=-back["n"])]
        keep = first.groupby(STATE[:-1], as_index=False)["n"].sum()
        state.update(tuple(keep[c].tolist() for c in STATE))
    yield _counts(pd.concat(changes))


def failure_counts(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """``(part, mask, good, toxic, n)`` over the documents (``doc_id``, ``text``, ``lang``) in
    the Parquet files at ``path``: how many of each language fail exactly the filters in
    ``mask``.  ``good`` and ``toxic`` come from ``labels(doc_id, quality, toxic)``.

    Runs as a stream of about ``batches`` micro-batches that ends when all files are read.
    State and the changes of every batch lie in the shared checkpoint folder, and a batch that
    is run again replaces what it wrote."""
    whole = spark.read.parquet(path)
    rows, files = whole.count(), len(whole.inputFiles())
    states = max(1, -(-rows // TEXTS_IN_STATE))
    marks = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"  # a stream takes a single file by a pattern only
    docs = spark.readStream.schema(whole.schema).option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(pattern)
    judged = _judged(docs)
    marked = judged.join(marks, judged["doc_id"] == marks["labelled"], "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "part", "mask", "same", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    changes = _combined(marked, states).groupBy("state").applyInPandasWithState(
        _retract, f"{COUNTED}, n long",
        "same array<binary>, doc_id array<long>, part array<string>, mask array<int>, good array<boolean>, toxic array<boolean>, n array<long>",
        "update", GroupStateTimeout.NoTimeout)

    folder = scratch_path(spark, "filter-audit")

    def write(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{folder}/stream").trigger(availableNow=True).start().awaitTermination()
    spark.createDataFrame([], f"{COUNTED}, n long").write.parquet(f"{folder}/changes/batch=-1")
    return spark.read.schema(f"{COUNTED}, n long").parquet(f"{folder}/changes").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from ``failure_counts``.

    ``kept`` documents pass this filter and all before it; ``removed`` fail it first;
    ``redundant`` fail it but were removed before; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are removed documents with these labels; ``shapley`` is what
    the filter removes, summed over all orders."""
    steps = [(order, i + 1, BITS[f], sum(BITS[x] for x in order[:i])) for order in map("".join, itertools.permutations(BITS)) for i, f in enumerate(order)]
    orders = len(steps) // len(BITS)
    listed = F.from_json(F.lit(str([list(map(str, s)) for s in steps]).replace("'", '"')), "array<array<string>>")
    masks = counts.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good").cast("long")).alias("good"), F.sum(F.col("n") * F.col("toxic").cast("long")).alias("toxic"))
    rows = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks")).select(
        "part", "masks", F.explode(listed).alias("s")).select(
        "part", "masks", F.col("s")[0].alias("filter_order"), *(F.col("s")[i].cast("int").alias(c) for i, c in ((1, "step"), (2, "own"), (3, "before"))))
    own, before = F.col("own"), F.col("before")

    def total(value, holds):
        return F.aggregate("masks", F.lit(0).cast("long"), lambda a, m: a + F.when(holds(m["mask"]), value(m)).otherwise(0))

    def n(m):
        return m["n"]

    def removed(mask):
        return (mask.bitwiseAND(own) != 0) & (mask.bitwiseAND(before) == 0)

    return rows.select(
        "part", "filter_order", "step",
        total(n, lambda mask: mask.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(n, removed).alias("removed"),
        total(n, lambda mask: (mask.bitwiseAND(own) != 0) & (mask.bitwiseAND(before) != 0)).alias("redundant"),
        total(n, lambda mask: mask == own).alias("unique_fails"),
        total(lambda m: m["good"], removed).alias("good_lost"),
        total(lambda m: m["toxic"], removed).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same share of the orders.
        total(lambda m: (m["n"] * orders / F.bit_count(m["mask"])).cast("long"), lambda mask: mask.bitwiseAND(own) != 0).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_orders(failure_counts(spark, f"{data_dir.rstrip('/')}/documents.parquet", read_table(spark, data_dir, "labels")))
