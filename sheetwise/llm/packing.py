"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.memory import frugal
from sheetwise.llm.tokens import BYTES_AT_ONCE, encoder, text_blocks
from sheetwise.sources.tables import read_table

#: Pieces packed at a time; it bounds a task's memory.
PIECES_AT_ONCE = 4_000


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, bytes_at_once: int = BYTES_AT_ONCE,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` for ``docs(doc_id, text)``: each text's token
    ids and ``end_id``, cut into pieces of at most ``length``.

    Only longer documents are cut, and then all pieces but the first are full.  ``start`` is
    the number of the document's ids before the piece; ``ids`` holds little-endian unsigned
    32-bit integers.  A null or empty text is one piece that holds the end id.  A task encodes
    about ``bytes_at_once`` of text at a time: fewer take less memory and more time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for some in text_blocks(batch, bytes_at_once):
                rows = []
                for row, ids in enumerate(encode(some.column("text"))):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % length + 1, n + 1, length)]
                    rows += [(row, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                row, piece, start, size, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(frugal(cut), f"doc_id {kind}, piece int, start long, length long, ids binary")


class _Bins:
    """Open sequences of one task, as rows of what is left: tokens, documents, attention cost,
    each as a share of its capacity."""

    def __init__(self, capacity: np.ndarray, weights: np.ndarray, first_id: int):
        self.capacity, self.weights, self.next_id = capacity, weights, first_id
        self.left, self.ids, self.filled = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for each length, given in falling order: the sequence that
        has room in every respect and whose remaining room would be least by weighted norm."""
        room = len(self.ids) + len(lengths)
        left, ids, filled = np.full((room, 3), -1.0), np.empty(room, np.int64), np.zeros(room, np.int64)
        n = len(self.ids)
        left[:n], ids[:n], filled[:n] = self.left, self.ids, self.filled
        where, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for i, length in enumerate(lengths):
            if length >= self.capacity[0]:  # fills a sequence by itself
                where[i], offsets[i], self.next_id = self.next_id, 0, self.next_id + 1
                continue
            need = np.array([length, 1, length * length]) / self.capacity
            after = left[:n] - need
            fits = np.flatnonzero(after.min(axis=1) > -1e-12) if n else []
            if len(fits):
                k = fits[np.argmin((after[fits] ** 2) @ self.weights)]
            else:
                k, n = n, n + 1
                left[k], ids[k] = 1.0, self.next_id
                self.next_id += 1
            left[k] -= need
            where[i], offsets[i] = ids[k], filled[k]
            filled[k] += length
        still = left[:n, 0] * self.capacity[0] > 0.5
        self.left, self.ids, self.filled = left[:n][still], ids[:n][still], filled[:n][still]
        return where, offsets


def pack(
    pieces: DataFrame, length: int = 2048, max_documents: int | None = None, max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) with ``sequence_id`` and
    ``offset``, its place there, gapless from 0.

    Vector best fit: a sequence holds at most ``length`` tokens, ``max_documents`` pieces and
    ``max_attention`` cost (the sum of squared piece lengths); a limit left out never binds.
    Longer pieces are placed first.  Pieces are spread by a hash, packed in each task, and
    ordered there, so a repeated task gives the same sequences; each task leaves a few
    sequences part-filled.  A piece that alone breaks a limit gets a sequence of its own.
    Other columns pass through."""
    capacity = np.array([length, max_documents or length, max_attention or length**2], float)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Bins(capacity, np.array(weights), TaskContext.get().partitionId() << 33)

        def packed(some: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            rows = pa.Table.from_batches(some)
            lengths = rows.column("length").to_numpy()
            order = np.argsort(-lengths, kind="stable")
            sequences, offsets = bins.place(lengths[order])
            rows = rows.take(pa.array(order)).append_column("sequence_id", pa.array(sequences))
            return rows.append_column("offset", pa.array(offsets)).to_batches()

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= PIECES_AT_ONCE:
                yield from packed(waiting)
                waiting = []
        if waiting:
            yield from packed(waiting)

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = pieces.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return (
        kept.repartition("doc_id", "piece").sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "length")
        .mapInArrow(frugal(fill), f"{schema}, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document stands among sequences of 2,048 tokens, with a
    checksum of its ids.  ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
