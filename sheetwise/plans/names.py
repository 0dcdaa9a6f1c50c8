"""Name-cleaning jobs over the staff roster and the researcher registry.

Each job takes the distinct non-null names of a column and adds the cleaned form, all with
native expressions from :mod:`sheetwise.functions.text`.  ``distinct`` is a hash aggregate
with map-side combining, so a name repeated millions of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import text
from sheetwise.sources.tables import read_table


def distinct_names(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of a name column."""
    return df.select(F.col(column).alias(alias or column)).filter(F.col(alias or column).isNotNull()).distinct()


def tokenize(df: DataFrame, column: str, extra_separators: str = "") -> DataFrame:
    """One row per word of ``column`` with its 0-based position ``pos``."""
    return df.select(
        column, F.posexplode(text.words(F.col(column), extra_separators)).alias("pos", "word")
    )


def name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each staff name, splitting also on commas, for blocking and matching."""
    names = distinct_names(read_table(spark, data_dir, "staff_roster"), "prof_name")
    return tokenize(names, "prof_name", ",").select(
        "prof_name", F.col("pos").cast("int").alias("pos"), "word"
    )


def squished_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff names with white space normalised to single spaces."""
    names = distinct_names(read_table(spark, data_dir, "staff_roster"), "prof_name")
    return names.select("prof_name", text.squish("prof_name").alias("squished"))


def folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researcher names with accents removed (each character's base letter)."""
    names = distinct_names(read_table(spark, data_dir, "researcher_registry"), "researcher_name")
    return names.select("researcher_name", text.fold_accents("researcher_name").alias("folded"))


def normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully normalised names from both the roster and the registry: squished (commas
    separate words too), accents folded, ASCII letters lowercased."""
    staff = read_table(spark, data_dir, "staff_roster").select(F.col("prof_name").alias("name"))
    registry = read_table(spark, data_dir, "researcher_registry").select(
        F.col("researcher_name").alias("name")
    )
    names = distinct_names(staff.unionByName(registry), "name")
    return names.select("name", text.normalize_text("name", ",").alias("normalized"))


def name_prefix_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking keys from the first two characters of each word, joined and spaced."""
    names = distinct_names(read_table(spark, data_dir, "staff_roster"), "prof_name")
    prefixes = text.word_prefixes(text.words("prof_name"), 2)
    return names.select(
        "prof_name",
        F.array_join(prefixes, "").alias("key_joined"),
        F.array_join(prefixes, " ").alias("key_spaced"),
    )


def tidy_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researcher names with space runs collapsed and spaces beside commas removed."""
    names = distinct_names(read_table(spark, data_dir, "researcher_registry"), "researcher_name")
    return names.select("researcher_name", text.tidy_delimiters("researcher_name").alias("tidy"))
