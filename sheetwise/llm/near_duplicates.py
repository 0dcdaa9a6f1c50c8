"""Near copies among whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.similarity import similar_groups
from sheetwise.sources.tables import read_table


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their sets of ``shingle``-word runs, ASCII letters lower-cased,
    have a Jaccard similarity of ``percent`` per cent or more; a component keeps its smallest
    ``doc_id``.  A null or empty text is linked with nothing and kept; so is a row with a null
    id, whose component is null.  Other columns are not read."""
    groups = similar_groups(spark, docs.select(F.col("doc_id").alias("id"), "text"), shingle, percent)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents by four-word shingles."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle=4)
