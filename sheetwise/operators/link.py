"""Joins and record linkage: lookups with defaults, left enrichment, and name matching by
clean key, abbreviated key, initials and bounded edit distance.

Lookups are broadcast only after their row count is checked against a bound; anything
larger goes through a shuffle join (with AQE free to broadcast it at run time or to split
skewed partitions).  Name links dedupe both sides before joining, so a popular name costs
one row per distinct spelling rather than one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sheetwise.functions import text

def lookup_table(code_lookups: DataFrame, name: str) -> DataFrame:
    """``(key, value)`` of one named lookup; keys and values are whitespace-squished and on
    a repeated key the higher ``row_no`` wins."""
    return (
        code_lookups.filter(F.col("lookup_name") == name)
        .select(
            text.squish("clave").alias("key"),
            text.squish("valor").alias("value"),
            "row_no",
        )
        .groupBy("key")
        .agg(F.max_by("value", "row_no").alias("value"))
    )


def lookup_with_default(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    out: str,
    on_miss: str,
    on_null: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Recode ``column`` through a ``(key, value)`` lookup into ``out``.

    A value the lookup lacks gives ``on_miss``; a null gives ``on_null`` (``on_miss`` when
    not given).  With an ``observation``, the job that computes the result also counts its
    ``rows`` and ``misses``, the rows whose value the lookup lacks."""
    lk = lookup.select(F.col("key").alias("_lk_key"), F.col("value").alias("_lk_value"))
    j = df.join(lk, df[column] == lk["_lk_key"], "left")
    if observation is not None:
        missed = F.col(column).isNotNull() & F.col("_lk_key").isNull()
        j = j.observe(observation, F.count("*").alias("rows"), F.count_if(missed).alias("misses"))
    null_value = on_miss if on_null is None else on_null
    return j.withColumn(
        out,
        F.when(F.col(column).isNull(), F.lit(null_value)).otherwise(F.coalesce(F.col("_lk_value"), F.lit(on_miss))),
    ).drop("_lk_key", "_lk_value")


def lookup_misses(df: DataFrame, column: str, lookup: DataFrame, count_alias: str = "rows") -> DataFrame:
    """Distinct non-null values of ``column`` that the lookup does not know, with how many
    rows hold each.  Counting first shrinks the data to one row per value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))
    keys = lookup.select(F.col("key").alias(column))
    return counts.join(keys, column, "left_anti")


def refine_category(column: Column, detail: Column, code: str) -> Column:
    """Where ``column == code`` and ``detail`` starts with ``code``, take ``detail``;
    otherwise keep ``column`` (nulls included)."""
    return F.when((column == F.lit(code)) & detail.startswith(code), detail).otherwise(column)


# -- name keys ----------------------------------------------------------------------------

def with_abbreviated_key(df: DataFrame, name: str, out: str = "name_key") -> DataFrame:
    """Adds ``out``, the abbreviated key of a ``"Surnames, Given names"`` column: the
    two-letter prefix of the first given word, then that of each surname word, joined by
    spaces (``Pérez López, Juan Pablo`` -> ``ju pé ló``).  No comma, a null name or an empty
    side gives null."""
    n = F.col(name)
    comma = F.instr(n, ",")
    surnames = text.word_prefixes(text.words(F.substring_index(n, ",", 1)), 2)
    given = text.word_prefixes(text.words(F.substring(n, comma + 1, 1 << 30)), 2)
    key = F.concat_ws(" ", F.slice(given, 1, 1), surnames)
    valid = n.isNotNull() & (comma > 0) & (F.size(surnames) > 0) & (F.size(given) > 0)
    return df.withColumn(out, F.when(valid, key))


def with_parts_key(df: DataFrame, given: str, paternal: str, maternal: str, out: str = "name_key") -> DataFrame:
    """Adds ``out``: the two-letter prefix of the first given name, then those of each
    paternal and maternal surname word; null or empty parts are skipped."""
    empty = F.array().cast("array<string>")
    g = F.slice(F.coalesce(text.word_prefixes(text.words(given), 2), empty), 1, 1)
    p = F.coalesce(text.word_prefixes(text.words(paternal), 2), empty)
    m = F.coalesce(text.word_prefixes(text.words(maternal), 2), empty)
    parts = F.concat(g, p, m)
    return df.withColumn(out, F.when(F.size(parts) > 0, F.array_join(parts, " ")))


def with_clean_key(df: DataFrame, name: str, out: str) -> DataFrame:
    """Adds the clean matching key of an already tidied name column."""
    return df.withColumn(out, text.clean_name_key(F.col(name)))
