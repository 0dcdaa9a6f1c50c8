"""Token ids of a corpus in compressed binary files, in document order.

A file holds the ids of its documents in a row, cut into blocks.  A block stores its smallest
id once and each id's distance from it in a width that serves most of them; the few larger
ones are patched in from an exception list.  An index gives each block's place, so a reader
can start at any document."""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.llm.memory import frugal
from sheetwise.llm.tokens import encoder, text_blocks
from sheetwise.session import scratch_path
from sheetwise.sources.tables import read_table

MAGIC = b"TOKPFOR1"
BLOCK = 4096
#: The share of a block's ids that its width must hold.
WIDTH_PERCENTILE = 95
#: Blocks decoded at a time.
BLOCKS_AT_ONCE = 256
#: Tasks that read files, at most.
READERS = 10_000
HEAD = "<IHHB"
TAIL = "<QQQ8s"
HEAD_SIZE, TAIL_SIZE = struct.calcsize(HEAD), struct.calcsize(TAIL)


def pack_block(ids: np.ndarray) -> bytes:
    """Smallest id, number of ids and exceptions, width; packed distances; exceptions."""
    low = int(ids.min())
    above = (ids - np.uint32(low)).astype("<u4")
    width = int(np.percentile(above, WIDTH_PERCENTILE, method="higher")).bit_length()
    large = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return (struct.pack(HEAD, low, len(ids), len(large), width) + np.packbits(bits, bitorder="little").tobytes()
            + large.astype("<u2").tobytes() + above[large].tobytes())


def unpack_block(data: bytes) -> np.ndarray:
    low, n, exceptions, width = struct.unpack_from(HEAD, data)
    size = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, HEAD_SIZE)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    above = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at = HEAD_SIZE + size
    above[np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return above + np.uint32(low)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds the folder, local or remote, and the folder's path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if ":" in folder else f"file://{folder}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` and list the files: ``(part, file, n_docs,
    n_tokens)``.  The files are written when the list is computed.

    Documents are range-partitioned and sorted by id, nulls first, so the parts in order hold
    the corpus in order.  Every document ends with ``end_id``; a null text is empty.  A file
    appears under its name only when it is whole, so a repeated task does no harm.  Ids of
    documents are whole numbers."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        part, encode, end = TaskContext.get().partitionId(), encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        name, own = f"part-{part:06d}.tokens", f".{uuid.uuid4().hex}"
        doc_ids, known, lengths, places, rest, at = [], [], [], [], b"", len(MAGIC)
        out = None
        for batch in batches:
            for some in text_blocks(batch):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{own}")
                    out.write(MAGIC)
                found = encode(some.column("text"))
                doc_ids.append(some.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
                known.append(some.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
                lengths.append(np.array([len(i) // 4 + 1 for i in found], np.int64))
                ids = np.frombuffer(rest + b"".join([i + end for i in found]), "<u4")
                whole = len(ids) // BLOCK * BLOCK
                for i in range(0, whole, BLOCK):
                    places.append(at)
                    at += out.write(pack_block(ids[i:i + BLOCK]))
                rest = ids[whole:].tobytes()
        if out is None:
            return
        if rest:
            places.append(at)
            at += out.write(pack_block(np.frombuffer(rest, "<u4")))
        n_docs, n_tokens = sum(map(len, doc_ids)), int(sum(n.sum() for n in lengths))
        for column, kind in ((places + [at], "<u8"), (np.concatenate(doc_ids), "<i8"), (np.concatenate(known), "u1"),
                             (np.concatenate(lengths), "<u8")):
            out.write(np.asarray(column).astype(kind).tobytes())
        out.write(struct.pack(TAIL, len(places), n_docs, at, MAGIC))
        out.close()
        store.move(f"{path}/{own}", f"{path}/{name}")
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": n_docs, "n_tokens": n_tokens}])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text").mapInArrow(frugal(write), "part long, file string, n_docs long, n_tokens long")
    )


def read_documents(path: str, store: fs.FileSystem) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file in order: id and token ids."""
    with store.open_input_file(path) as file:
        size = file.size()
        n_blocks, n_docs, at, magic = struct.unpack(TAIL, file.read_at(TAIL_SIZE, size - TAIL_SIZE))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file, or not whole")
        index = file.read_at(size - TAIL_SIZE - at, at)
        places = np.frombuffer(index, "<u8", n_blocks + 1).tolist()
        doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * (n_blocks + 1)).tolist()
        known = np.frombuffer(index, "u1", n_docs, 8 * (n_blocks + 1 + n_docs)).tolist()
        lengths = np.frombuffer(index, "<u8", n_docs, 8 * (n_blocks + 1 + n_docs) + n_docs).tolist()
        ids, used, block = np.empty(0, np.uint32), 0, 0
        for doc_id, valid, length in zip(doc_ids, known, lengths, strict=True):
            parts = [ids[used:used + length]]
            got = len(parts[0])
            used += got
            while got < length:
                to = min(block + BLOCKS_AT_ONCE, n_blocks)
                data = file.read_at(places[to] - places[block], places[block])
                ids = np.concatenate([unpack_block(data[a - places[block]:b - places[block]])
                                      for a, b in zip(places[block:to], places[block + 1:to + 1])])
                block, used = to, min(length - got, len(ids))
                parts.append(ids[:used])
                got += used
            yield (doc_id if valid else None), np.concatenate(parts)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the listed files: ``start`` counts the
    ids of all documents before it, ``ids`` holds little-endian unsigned 32-bit integers.

    ``files`` is read more than once, so save the list of a writer first.  Only this list, one row
    for each file, is ordered in one task; the files are read by as many tasks as there are."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, size, start = [], 0, row["first"]
                for doc_id, ids in read_documents(f"{path}/{row['file']}", store):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > BLOCK * BLOCKS_AT_ONCE:
                        yield _documents(rows)
                        rows, size = [], 0
                yield _documents(rows)

    # A list of files is small, so Spark would merge its partitions unless their number is given.
    return placed.select("file", "first").repartition(min(READERS, max(1, files.count())), "first").mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def tokenized_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files in the shared folder and describe them as read back.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "token-files")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer).checkpoint()
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
