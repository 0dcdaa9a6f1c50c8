"""Grouped summaries: sums with a HAVING threshold, non-null counts and distinct rows.

All of them are hash aggregates with partial (map-side) aggregation, so a skewed group key
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], value: str, alias: str = "total") -> DataFrame:
    """Grouped sum; null keys form their own group and an all-null group sums to 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).cast("double").alias(alias))


def having_at_least(totals: DataFrame, measure: str, threshold: float) -> DataFrame:
    """Groups whose measure is at or above a threshold (a HAVING clause)."""
    return totals.filter(F.col(measure) >= F.lit(threshold))


def count_by(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Grouped count of the non-null values of a column."""
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def sort_by(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort on keys in one direction, nulls first (as the reports list them)."""
    order = [F.col(k).desc_nulls_first() if descending else F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*order)


def dedup_with_counts(df: DataFrame, alias: str = "copies") -> DataFrame:
    """Distinct rows over all columns (null equals null) with how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(alias))


def dedup_in_order(df: DataFrame, order: Sequence[str | Column], columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default), in the order of their first occurrence.

    Each distinct row carries the smallest ``order`` of its copies through the aggregate, which
    combines map-side, and the result is sorted by it in ranges, so no task sees all rows."""
    kept = list(columns or df.columns)
    first = df.select(*(F.col(f"`{c}`") for c in kept), F.struct(*order).alias("_at")).groupBy(*(f"`{c}`" for c in kept)).agg(F.min("_at").alias("_first"))
    return first.orderBy("_first").drop("_first")
