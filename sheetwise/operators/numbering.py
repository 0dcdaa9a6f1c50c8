"""Numbering rows in order without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str | Column], keys: Sequence[str] = (), out: str = "number") -> DataFrame:
    """``df`` with ``out``: each row's place among the rows of equal ``keys``, from 0, in the
    given order.

    A prefix sum over blocks: the table is sorted into ranges of rows, so a key with most of
    the rows spans many tasks; each task numbers its own rows, and a small table of counts for
    each key and task says where these start.  Rows that are equal in keys and order cannot be
    told apart by a range and share a task.  The sorted table goes to the shared checkpoint
    folder, because a second sort could cut it elsewhere."""
    checkpoint_root(df.sparkSession)
    by_key = [F.col(k).asc_nulls_first() for k in keys]
    placed = df.orderBy(*by_key, *order).withColumn("_place", F.monotonically_increasing_id()).withColumn(
        "_task", F.shiftright("_place", 33)).checkpoint()
    names = [f"_key{i}" for i in range(len(keys))]
    counts = placed.groupBy(*(F.col(k).alias(n) for k, n in zip(keys, names)), F.col("_task").alias("_of")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*names).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).drop("_first", "_rows")
    same = [F.col("_task") == F.col("_of"), *(F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names))]
    return placed.join(starts, same).withColumn(out, F.col("_start") + F.col("_place")).drop("_place", "_task", "_of", "_start", *names)
