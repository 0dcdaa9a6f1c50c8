"""Dealing records to weighted shards so that few of them move when a shard is added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.sources.tables import read_table

#: Rows that one task numbers within a shard, on average.
ROWS_PER_BLOCK = 200_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard with the highest score for this key (weighted rendezvous hashing).

    A score depends on the key, the shard's number and the shard's weight alone, so adding a
    shard moves only the rows that it wins, and a shard's share is its share of the weights.
    Rows with a null key all go to one shard."""
    def score(i: int, weight: float) -> Column:
        # 52 bits of the hash, as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 12).cast("double") + 0.5) / 2.0**52
        return F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("score"), F.lit(i).alias("shard"))

    if not weights or any(w <= 0 for w in weights):
        raise ValueError("every shard needs a weight above 0")
    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.
    Columns of these names are replaced.

    A shard grows with the input, so no task numbers a whole one: a shard is cut into blocks
    by a hash of the key, each block is numbered by itself, and starts after the rows of the
    blocks before it.  Repeated keys share a shard and get slots of their own."""
    blocks = max(1, rows.count() // (len(weights) * ROWS_PER_BLOCK))
    placed = rows.withColumn("shard", rendezvous_shard(F.col(key), weights)).withColumn(
        "__block", F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "__block").agg(F.count("*").alias("n")).select(
        F.col("shard").alias("__of"), F.col("__block").alias("__at"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__block").orderBy(key)
    return (
        placed.withColumn("__place", F.row_number().over(within) - 1)
        .join(starts, (F.col("shard") == F.col("__of")) & (F.col("__block") == F.col("__at")))
        .withColumn("slot", F.col("__start") + F.col("__place"))
        .drop("__of", "__at", "__block", "__start", "__place")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard if there were one more.

    ``size`` is the text's bytes plus eight for its length; a null text has none."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
