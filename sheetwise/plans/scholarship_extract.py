"""Scholarship extract: the award lines of the scholarship workbooks in a corpus.

From each scholarship workbook (files whose name does not end in ``s.xlsx``, which marks
drop-out lists), the sheet ``Becas por programa`` is read; data rows whose first column is
filled and whose aid type (column 20) is tuition are kept; five columns are projected
(institution, degree, student id, student name, award percentage) and spaces are tidied.
The result feeds the scholarship summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import text
from sheetwise.operators import sheets
from sheetwise.plans import scholarships
from sheetwise.plans.corpus import load_cells

SHEET = "Becas por programa"
# Aid types that count as tuition (column 20, 1-based), trailing spaces allowed.
TUITION_PATTERN = r"^(Pagos 2 al 6|Colegiatura|Pagos 02 al 06) *$"
AID_TYPE_POSITION = 19
# Projected columns (0-based positions) and their names in the award table.
PROJECTION = {
    0: "institution",
    2: "degree",
    8: "student_id",
    14: "student_name",
    21: "award_pct",
}


def tidy_spaces(c):
    """Runs of spaces become one and a space before a comma goes."""
    return text.tidy_delimiters(c, after_comma=False)


def extract_awards(cells: DataFrame) -> DataFrame:
    """Award lines of every scholarship workbook: ``path``, ``row_idx`` and the five award
    columns as tidied text."""
    name = F.regexp_extract("path", r"[^/]*$", 0)
    books = cells.filter(name.endswith(".xlsx") & ~name.endswith("s.xlsx") & (F.col("sheet") == SHEET))
    positions = sorted(PROJECTION) + [AID_TYPE_POSITION]
    names = [PROJECTION[p] for p in sorted(PROJECTION)] + ["aid_type"]
    rows = sheets.rows_by_position(books, positions, names)
    kept = rows.filter((F.col("institution") != "") & F.col("aid_type").rlike(TUITION_PATTERN))
    return kept.select("path", "row_idx", *[tidy_spaces(F.col(n)).alias(n) for n in names[:-1]])


def typed_awards(extract: DataFrame) -> DataFrame:
    """The extract with the id and percentage read as numbers (text that is not a number
    becomes null), shaped like the award table."""
    return extract.select(
        "institution", "degree",
        F.trim(F.col("student_id")).try_cast("bigint").alias("student_id"),
        "student_name",
        F.trim(F.col("award_pct")).try_cast("double").alias("award_pct"),
    )


def scholarship_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuition award lines extracted from the scholarship workbooks."""
    return extract_awards(load_cells(spark, data_dir))


def extracted_scholarship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scholarship summary's qualifying counts computed from the workbook extract."""
    _, _, counts = scholarships.scholarship_summary(typed_awards(scholarship_extract(spark, data_dir)))
    return counts
