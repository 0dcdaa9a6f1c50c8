"""Scholarship jobs over award lines (``beca_awards``).

An award line is ``(institution, degree, student_id, student_name, award_pct)``; a student
may hold several awards.  The summary adds each student's percentages per institution and
degree, keeps students at or above a threshold (200 by default: more than a full
scholarship), and counts them per institution and degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import summarize
from sheetwise.session import scratch_path
from sheetwise.sources import csv as csv_io
from sheetwise.sources import workbooks
from sheetwise.sources.tables import read_table

AWARD_KEYS = ["institution", "degree", "student_id"]
PAIR_KEYS = ["institution", "degree"]
THRESHOLD = 200.0


def scholarship_summary(awards: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(totals, qualifying, counts)``.

    totals: the summed percentage per (institution, degree, student_id); qualifying: the
    totals at or above ``threshold``; counts: per (institution, degree), the number of
    qualifying students with an id, sorted by institution then degree, both descending with
    nulls first."""
    totals = summarize.sum_by(awards, AWARD_KEYS, "award_pct", "total")
    qualifying = summarize.having_at_least(totals, "total", threshold)
    counts = summarize.sort_by(summarize.count_by(qualifying, PAIR_KEYS, "student_id", "IDs"), PAIR_KEYS, descending=True)
    return totals, qualifying, counts


def scholarship_qualifying_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per institution and degree whose percentages sum to at least 200.

    The counts table is small (one row per institution and degree); it is cached, written in
    its order as one CSV file under the shared checkpoint folder, and returned."""
    _, _, counts = scholarship_summary(read_table(spark, data_dir, "beca_awards"))
    counts = counts.cache()
    csv_io.write_csv(counts.coalesce(1), scratch_path(spark, "scholarship-counts"))
    return counts


def scholarship_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's total percentage per institution and degree, and whether it reaches the
    threshold.  The totals, the qualifying students and the counts are also written, in a fresh
    folder under the shared checkpoint folder; the totals are computed once."""
    out = scratch_path(spark, "scholarship-summary")
    totals, _, _ = scholarship_summary(read_table(spark, data_dir, "beca_awards"))
    totals.write.parquet(f"{out}/totals")
    saved = spark.read.parquet(f"{out}/totals")
    qualifying = summarize.having_at_least(saved, "total", THRESHOLD)
    qualifying.write.parquet(f"{out}/qualifying")
    summarize.count_by(qualifying, PAIR_KEYS, "student_id", "IDs").write.parquet(f"{out}/counts")
    return saved.select(*AWARD_KEYS, F.col("total").alias("total_pct"), (F.col("total") >= THRESHOLD).alias("qualifies"))


def award_lines_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award lines without repeats, in the order in which they were first entered."""
    awards = read_table(spark, data_dir, "beca_awards")
    return summarize.dedup_in_order(
        awards.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}), ["_file", "_row"], awards.columns)


def distinct_award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award lines with exact repeats collapsed, and how many copies each had."""
    return summarize.dedup_with_counts(read_table(spark, data_dir, "beca_awards"))


def award_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award lines exported as fully quoted CSV and read back with inferred types."""
    awards = read_table(spark, data_dir, "beca_awards")
    path = scratch_path(spark, "award-csv")
    csv_io.write_csv(awards, path)
    return csv_io.read_csv(spark, path)


def award_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award lines exported as one workbook per institution and one sheet per degree.

    The manifest (one row per written sheet part) is saved as Parquet next to the files,
    so the export runs once however often the result is read."""
    awards = read_table(spark, data_dir, "beca_awards")
    out = scratch_path(spark, "award-workbooks")
    manifest = workbooks.write_table_workbooks(awards, out + "/files", "institution", "degree")
    manifest.write.parquet(out + "/manifest")
    return spark.read.parquet(out + "/manifest").select(
        "institution", "degree", "part", F.col("rows").cast("bigint").alias("rows")
    )


SCHOLARSHIP_QUALIFYING_COUNTS_SQL = """
WITH t AS (SELECT institution, degree, student_id, coalesce(sum(award_pct), 0) AS total
           FROM beca_awards GROUP BY institution, degree, student_id)
SELECT institution, degree, count(student_id) AS IDs FROM t WHERE total >= 200
GROUP BY institution, degree
ORDER BY institution DESC NULLS FIRST, degree DESC NULLS FIRST
"""

DISTINCT_AWARD_ROWS_SQL = """
SELECT institution, degree, student_id, student_name, award_pct, count(*) AS copies
FROM beca_awards GROUP BY ALL
"""

AWARD_CSV_ROUND_TRIP_SQL = "SELECT * FROM beca_awards"

SCHOLARSHIP_TOTALS_SQL = """
SELECT institution, degree, student_id, coalesce(sum(award_pct), 0) AS total_pct, coalesce(sum(award_pct), 0) >= 200 AS qualifies
FROM beca_awards GROUP BY ALL
"""
