"""From raw documents to packed training sequences, one operator after another.

Every stage works on all that the one before it kept, and is written as Parquet to the shared
checkpoint folder before the next begins, so a lost executor costs no more than a stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.decontaminate import leaked_items
from sheetwise.llm.near_duplicates import near_duplicates
from sheetwise.llm.packing import pack, token_pieces
from sheetwise.llm.quality import judge_quality
from sheetwise.llm.repeated_bytes import cut_spans, repeated_spans
from sheetwise.session import checkpoint_root, scratch_path
from sheetwise.sources.tables import read_table


ROW = "__row"
#: Rows whose id is missing or repeats are numbered from here.
FIRST_NUMBER = 2**62


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, so that the stages judge rows and never drop
    a text for what another row with its id holds.  The number is the id, where only one row has
    it; the others follow the files that ``docs`` are read from, and are the same each time."""
    checkpoint_root(docs.sparkSession)
    repeated = docs.groupBy(F.col("doc_id").alias("__again")).agg(F.count("*").alias("n")).filter("n > 1 AND __again IS NOT NULL").select("__again").checkpoint()
    number = F.monotonically_increasing_id() + FIRST_NUMBER
    if repeated.isEmpty():
        return docs.withColumn(ROW, F.coalesce("doc_id", number))
    return docs.withColumn(ROW, number).join(repeated, F.col("doc_id") == F.col("__again"), "left").withColumn(
        ROW, F.when(F.col("__again").isNull(), F.coalesce("doc_id", ROW)).otherwise(F.col(ROW))).drop("__again")


def _as_ids(numbered: DataFrame) -> DataFrame:
    """The rows as an operator sees them: their number is their id."""
    return numbered.drop("doc_id").withColumnRenamed(ROW, "doc_id")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows that are not among the ``doc_id`` of ``rejected``, without their numbers."""
    gone = rejected.select(F.col("doc_id").alias("__rejected")).distinct()
    return numbered.join(gone, F.col(ROW) == F.col("__rejected"), "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = _numbered(docs)
    return _without(rows, judge_quality(spark, _as_ids(rows)).filter(~F.col("kept")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, rows that repeat another included."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(spark, _as_ids(rows)).filter(~F.col("kept")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut byte strings of 100 and more that stand further ahead in the corpus.  Documents of
    which nothing is left go; ``n_chars``, where there is one, follows the text."""
    rows = _numbered(docs).withColumnsRenamed({"doc_id": "__own_id", ROW: "doc_id"})
    cut = cut_spans(rows, repeated_spans(spark, rows)).filter(~F.col("__cut") | (F.trim("text") != ""))
    cut = cut.drop("doc_id").withColumnRenamed("__own_id", "doc_id")
    n_chars = F.when(F.col("__cut"), F.length("text")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None
    return cut.select(*(n_chars.cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away benchmark items."""
    rows = _numbered(docs)
    return _without(rows, leaked_items(spark, _as_ids(rows), read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 2,048.  Executors still hold memory of
    the stages before, so texts are encoded in smaller blocks."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), bytes_at_once=4_000_000))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
