"""Yearly indicator history: the wide indicator table (15 measures, three periods each,
with irregular column suffixes) turned into a typed long table with one row per campus,
study area and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import reshape
from sheetwise.session import scratch_path
from sheetwise.sources.tables import read_table

YEARS = [2021, 2022, 2023]
# Column suffixes for the three years: calendar years, school seasons, and the irregular
# spans of three measures.
CALENDAR = ["2021", "2022", "2023"]
SEASON = ["20_21", "21_22", "22_23"]

# (measure, output type, suffixes for 2021, 2022, 2023), in output column order.
MEASURES = [
    ("ranking_position", "string", CALENDAR),
    ("market_share", "double", SEASON),
    ("students", "bigint", CALENDAR),
    ("enrolment_cagr", "double", ["18_21", "21_22", "20_23"]),
    ("research_professors", "bigint", CALENDAR),
    ("publications", "bigint", ["17_22", "18_23", "19_23"]),
    ("nps", "double", SEASON),
    ("nps_relative_place", "bigint", SEASON),
    ("applications", "bigint", SEASON),
    ("acceptance_rate", "double", SEASON),
    ("enrolment_rate", "double", SEASON),
    ("exam_score", "bigint", ["2020", "2021", "2022"]),
    ("examinee_rate", "double", CALENDAR),
    ("pass_rate", "double", SEASON),
    ("relative_market_share", "double", SEASON),
]


def period_mapping() -> dict[int, dict[str, str]]:
    """``{year: {measure: source column}}`` for the indicator table."""
    return {
        year: {m: f"{m}_{suffixes[i]}" for m, _, suffixes in MEASURES}
        for i, year in enumerate(YEARS)
    }


def _typed(c: F.Column, t: str) -> F.Column:
    """Trimmed text cast to a type; text that is not a number of that type becomes null."""
    v = F.trim(c)
    if t == "string":
        return c
    if t == "bigint":
        return F.when(v.rlike("^[+-]?[0-9]+$"), v.try_cast("bigint"))
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("double"))


def indicator_long(wide: DataFrame) -> DataFrame:
    """The typed long table: campus, year, study_area, the 15 measures, row_order."""
    long = reshape.unpivot_periods(wide, ["campus", "study_area", "row_order"], period_mapping())
    return long.select(
        "campus", "year", "study_area",
        *[_typed(F.col(m), t).alias(m) for m, t, _ in MEASURES],
        F.col("row_order").cast("bigint").alias("row_order"),
    )


def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly indicator table in typed long form, also written as Parquet under the
    shared checkpoint folder."""
    out = indicator_long(read_table(spark, data_dir, "indicator_wide"))
    path = scratch_path(spark, "indicator-history")
    out.write.parquet(path)
    return spark.read.parquet(path)


def indicator_unpivot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source row, year and measure, with the raw text."""
    return reshape.unpivot_measures(
        read_table(spark, data_dir, "indicator_wide"), ["campus", "study_area", "row_order"], period_mapping()
    )


def _sql_cast(col: str, t: str) -> str:
    if t == "string":
        return col
    if t == "bigint":
        return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END"
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


# SQL statements of the indicator jobs (DuckDB dialect), used by tests.
INDICATOR_HISTORY_SQL = " UNION ALL ".join(
    "SELECT campus, CAST({y} AS BIGINT) AS year, study_area, {cols}, row_order FROM indicator_wide".format(
        y=year,
        cols=", ".join(f"{_sql_cast(f'{m}_{sfx[i]}', t)} AS {m}" for m, t, sfx in MEASURES),
    )
    for i, year in enumerate(YEARS)
)

INDICATOR_UNPIVOT_TEXT_SQL = " UNION ALL ".join(
    f"SELECT campus, study_area, row_order, CAST({year} AS BIGINT) AS year, '{m}' AS measure, "
    f"CAST({m}_{sfx[i]} AS VARCHAR) AS value FROM indicator_wide"
    for i, year in enumerate(YEARS) for m, _, sfx in MEASURES
)
