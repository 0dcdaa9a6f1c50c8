"""Jobs whose answer SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from sheetwise.plans import consolidation, corpus, faculty, indicators, scholarships
from tests.oracle import assert_same

CASES = [
    (corpus.sheet_catalog, corpus.SHEET_CATALOG_SQL, True),
    (consolidation.file_families, consolidation.FILE_FAMILIES_SQL, False),
    (corpus.header_catalog, corpus.HEADER_CATALOG_SQL, False),
    (corpus.column_types, corpus.COLUMN_TYPES_SQL, False),
    (corpus.unanchored_rows, corpus.UNANCHORED_ROWS_SQL, False),
    (corpus.error_cells_report, corpus.ERROR_CELLS_REPORT_SQL, False),
    (corpus.serial_dates, corpus.SERIAL_DATES_SQL, False),
    (corpus.sheet_filter_rules, corpus.SHEET_FILTER_RULES_SQL, False),
    (corpus.institution_aliases, corpus.INSTITUTION_ALIASES_SQL, False),
    (corpus.level_flags, corpus.LEVEL_FLAGS_SQL, False),
    (scholarships.scholarship_qualifying_counts, scholarships.SCHOLARSHIP_QUALIFYING_COUNTS_SQL, True),
    (scholarships.distinct_award_rows, scholarships.DISTINCT_AWARD_ROWS_SQL, False),
    (scholarships.award_csv_round_trip, scholarships.AWARD_CSV_ROUND_TRIP_SQL, False),
    (faculty.area_code_misses, faculty.AREA_CODE_MISSES_SQL, False),
    (faculty.country_code_misses, faculty.COUNTRY_CODE_MISSES_SQL, False),
    (faculty.teaching_ids_conformed, faculty.TEACHING_IDS_CONFORMED_SQL, False),
    (faculty.faculty_teaching_enriched, faculty.FACULTY_TEACHING_ENRICHED_SQL, False),
    (faculty.faculty_headcounts, faculty.FACULTY_HEADCOUNTS_SQL, False),
    (indicators.indicator_history, indicators.INDICATOR_HISTORY_SQL, False),
    (indicators.indicator_unpivot_text, indicators.INDICATOR_UNPIVOT_TEXT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_csv_round_trip_types(spark, sf_tiny):
    df = scholarships.award_csv_round_trip(spark, sf_tiny)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("institution", "string"), ("degree", "string"), ("student_id", "bigint"),
        ("student_name", "string"), ("award_pct", "double"),
    ]
