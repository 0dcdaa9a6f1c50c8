"""Exact nearest vectors by inner product, with vector-approximation files.

Every vector is also kept as a row of coarse cells, one small number for each dimension.  The
cells bound each inner product from both sides, so most vectors are ruled out without being
read.  The rest are read in the order of their upper bounds, until no bound left can beat the
kth best score found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.session import checkpoint_root
from sheetwise.sources.tables import read_table

#: Rows in a block of candidates and in one of queries; a task holds one of each.
CANDIDATES_IN_BLOCK = 2_048
QUERIES_IN_BLOCK = 8_192
#: Queries bounded at a time, and vectors read at a time for one query.
QUERIES_AT_ONCE = 512
READ_AT_ONCE = 64
#: Numbers in the grids that are sent to every task; larger grids are joined by vector length.
BROADCAST_NUMBERS = 1_000_000


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, dims, exact)`` of ``vectors(vec_id, embedding)``: each component times
    ``scale``, rounded down, as little-endian 64-bit integers.  A vector that is null or empty,
    or holds a null or a component that is not finite, is left out; so is a null id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, dims, exact = [], [], []
            for i, vector in enumerate(batch.column("embedding")):
                values = np.floor(scale * vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)) if vector.is_valid else np.empty(0)
                if len(values) and np.isfinite(values).all() and batch.column("vec_id")[i].is_valid:
                    if np.abs(values).max() * np.sqrt(len(values)) >= 2.0**31:
                        raise OverflowError("a component is too large for scores of 64 bits")
                    rows.append(i)
                    dims.append(len(values))
                    exact.append(values.astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows, pa.int64())), pa.array(dims, pa.int32()), pa.array(exact, pa.binary())],
                ["vec_id", "dims", "exact"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, dims int, exact binary")


def grids(vectors: DataFrame, bits: int) -> DataFrame:
    """``(dims, low, step)``: for vectors of each length, the least component of every
    dimension and the width that cuts its range into ``2 ** bits`` cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for dims, exact in zip(batch.column("dims").to_pylist(), batch.column("exact").to_pylist(), strict=True):
                values = np.frombuffer(exact, "<i8")
                low, high = ranges.setdefault(dims, [values.copy(), values.copy()])
                np.minimum(low, values, out=low)
                np.maximum(high, values, out=high)
        rows = [(dims, i, a, b) for dims, (low, high) in ranges.items() for i, (a, b) in enumerate(zip(low.tolist(), high.tolist()))]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))], ["dims", "place", "low", "high"])

    one = vectors.select("dims", "exact").mapInArrow(run, "dims int, place int, low long, high long").groupBy("dims", "place").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    width = F.ceil((F.col("high") - F.col("low") + 1) / F.lit(float(2**bits)))
    sides = F.sort_array(F.collect_list(F.struct("place", "low", width.alias("step"))))
    return one.groupBy("dims").agg(sides.alias("side")).select("dims", F.col("side.low").alias("low"), F.col("side.step").alias("step"))


def approximate(vectors: DataFrame, grid: DataFrame) -> DataFrame:
    """``vectors`` with their grid and ``cells``, one unsigned byte for each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [((np.frombuffer(v.as_py(), "<i8") - np.array(a.as_py())) // np.array(s.as_py())).astype(np.uint8).tobytes()
                     for v, a, s in zip(batch.column("exact"), batch.column("low"), batch.column("step"))]
            yield batch.append_column("cells", pa.array(cells, pa.binary()))

    numbers = grid.agg(F.sum("dims")).first()[0] or 0
    placed = vectors.join(F.broadcast(grid) if numbers <= BROADCAST_NUMBERS else grid, "dims")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    return placed.mapInArrow(run, f"{schema}, cells binary")


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _best_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> list[tuple[int, int, int]]:
    """Row of the query, row of the candidate and score, for the ``k`` best candidates of every
    query in this block.  ``candidates`` are in the order of their ids."""
    exact = _matrix(candidates.column("exact"), "<i8")
    ids = np.array(candidates.column("vec_id").to_pylist())
    _, first, copies = np.unique(exact, axis=0, return_index=True, return_inverse=True)
    order = np.argsort(copies, kind="stable")
    order = order[np.append(True, (np.diff(copies[order]) != 0) | (ids[order][1:] != ids[order][:-1]))]
    # Equal vectors tie everywhere, so their k + 1 smallest ids are enough: one may be the query's own.
    starts = np.searchsorted(copies[order], np.arange(len(first) + 1))
    holders = [order[a:min(a + k + 1, b)].tolist() for a, b in zip(starts.tolist(), starts[1:].tolist())]

    low, step = (np.array(candidates.column(c)[0].as_py(), float) for c in ("low", "step"))
    centres = low + step * _matrix(candidates.column("cells"), np.uint8)[first] + (step - 1) / 2
    vectors, own = _matrix(queries.column("query"), "<i8"), queries.column("query_id").to_pylist()
    found = []
    for at in range(0, len(vectors), QUERIES_AT_ONCE):
        some = vectors[at:at + QUERIES_AT_ONCE].astype(float)
        # No component is further from its cell's centre than this, rounding included.
        slack = np.abs(some) @ ((step - 1) / 2) + 1e-9 * np.abs(some).sum(axis=1) * np.abs(centres).max() + 1e-6
        upper = some @ centres.T + slack[:, None]
        for i, bounds in enumerate(upper):
            scores: list[tuple[int, object, int]] = []
            seen = 0
            # Its lower bounds are 2 x slack below, so what can matter stands above the kth of them.
            near = min(k + 1, len(bounds))
            wanted = np.flatnonzero(bounds >= np.partition(bounds, -near)[-near] - 2 * slack[i])
            wanted = wanted[np.argsort(-bounds[wanted], kind="stable")]
            while seen < len(wanted) and (len(scores) < k or bounds[wanted[seen]] >= -scores[k - 1][0]):
                read = wanted[seen:seen + READ_AT_ONCE]
                seen += READ_AT_ONCE
                for distinct, score in zip(read.tolist(), (exact[first[read]] @ vectors[at + i]).tolist()):
                    scores += [(-score, ids[row], row) for row in holders[distinct] if ids[row] != own[at + i]]
                scores.sort()
                del scores[k:]
            found += [(at + i, row, -score) for score, _, row in scores]
    return found


def most_similar(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, bits: int = 6) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``vectors(vec_id, embedding)``
    that ``is_query`` picks, the ``k`` other rows with the highest inner product, ties to the
    smaller id; all of them, where there are fewer.

    Products are taken of integer vectors (see ``integer_vectors``, also for rows that take no
    part), so they are exact and equal everywhere.  Only vectors of the same length are
    compared.  Where an id repeats, it counts once, with its best score, and is never its own
    neighbour.  ``bits`` (up to 8) sets how fine the cells are, never the result.

    Queries and candidates are dealt into blocks of bounded size by a hash of the id, and every
    two blocks meet in one group, which returns at most ``k`` rows for each of its queries.  The
    approximation file goes to the shared checkpoint folder."""
    checkpoint_root(spark)
    whole = integer_vectors(vectors, scale).checkpoint()
    file = approximate(whole, grids(whole, bits).checkpoint()).checkpoint()
    wanted = file.join(vectors.filter(is_query).select("vec_id").distinct(), "vec_id", "left_semi").select(
        F.col("vec_id").alias("query_id"), F.col("dims").alias("query_dims"), F.col("exact").alias("query")).distinct()
    blocks = max(1, -(-file.count() // CANDIDATES_IN_BLOCK))
    query_blocks = max(1, -(-wanted.count() // QUERIES_IN_BLOCK))

    def dealt(table: DataFrame, key: str, own: str, n: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            found = _best_in_block(queries, candidates, k)
        one, other, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": queries.column("query_id").take(pa.array(one, pa.int64())),
                         "vec_id": candidates.column("vec_id").take(pa.array(other, pa.int64())), "score": pa.array(score, pa.int64())})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    asking = dealt(wanted, "query_id", "a", query_blocks, "b", blocks).groupBy("query_dims", "a", "b")
    asked = dealt(file, "vec_id", "block", blocks, "query_block", query_blocks).groupBy("dims", "query_block", "block")
    near = asking.cogroup(asked).applyInArrow(compare, f"query_id {kind}, vec_id {kind}, score long")
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours, among all embeddings, of every fiftieth one."""
    return most_similar(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
