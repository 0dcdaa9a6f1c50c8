"""Reshaping: wide multi-period measures to a long table.

The unpivot is one ``inline`` of an array of structs per input row, so it streams through
a single scan with no shuffle, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_periods(
    df: DataFrame,
    ids: Sequence[str],
    mapping: Mapping[int, Mapping[str, str]],
    period_name: str = "year",
) -> DataFrame:
    """Multi-measure wide to long: one output row per input row and period.

    ``mapping`` is ``{period: {measure: source column}}``; all periods must list the same
    measures.  Values pass through unchanged and null rows are kept."""
    periods = list(mapping)
    measures = list(mapping[periods[0]])
    rows = F.array(*[
        F.struct(F.lit(p).cast("bigint").alias(period_name),
                 *[F.col(mapping[p][m]).alias(m) for m in measures])
        for p in periods
    ])
    return df.select(*ids, F.inline(rows))


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    mapping: Mapping[int, Mapping[str, str]],
    period_name: str = "year",
) -> DataFrame:
    """Fully long form: one row per input row, period and measure, with the source text in
    ``value`` (null values kept)."""
    cells = []
    for p, cols in mapping.items():
        for m, c in cols.items():
            cells.append(F.struct(
                F.lit(p).cast("bigint").alias(period_name),
                F.lit(m).alias("measure"),
                F.col(c).cast("string").alias("value"),
            ))
    return df.select(*ids, F.inline(F.array(*cells)))
