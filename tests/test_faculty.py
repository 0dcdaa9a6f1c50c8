"""Faculty indicators with known answers; the staff and their classes are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetwise.plans import faculty


@pytest.fixture(scope="module")
def tables(spark):
    teaching = spark.createDataFrame([
        (1, "11", "1", "Pérez López, Juan", "MEX", "ING", "Ingeniería", 10.0, "Planta", "Doctorado", 0),
        (1, " 12 ", "1", "PÉREZ  LÓPEZ, Juan", "MEX", "ING", "Ingeniería", 12.0, "Planta", "Doctorado", 1),
        (2, "13", "2", "Díaz Ruiz, Ana", "MEX", "ING", "Medicina", 8.0, "Asignatura", "Maestría", 2),
        (3, "14", "2", "Soto Mar, Eva", "MEX", "ING", "Medicina", 6.0, "Planta", "Maestría", 3),
        (4, "15", "3", "Gil Paz, Leo", "MEX", "CSAL", "Medicina", 5.0, "Planta", "Doctor en Medicina", 4),
    ], "prof_id long, class_id string, course_id string, prof_name string, campus string, acad_group string, hr_area string, "
       "weekly_hours double, contract_type string, last_degree string, row int")
    languages = spark.createDataFrame(
        [("1", "12", "1", "INGLES AVANZADO"), ("1", "12", "1", "INGLES"), ("2", "13", "2", "FRANCES"), ("3", "99", "2", "INGLES")],
        "prof_id string, class_id string, course_id string, language string")
    degrees = spark.createDataFrame(
        [("1", "Berlín", "Doctorado"), (" 1", "Berlín", "Doctorado"), ("2", "Boston", "Doctorado"), ("3", "Lima", "Doctorado"), ("4", "Berlín", "Maestría")],
        "prof_id string, place string, degree string")
    lookups = spark.createDataFrame(
        [("areas", 1, "Ingeniería", "ING"), ("areas", 2, "Medicina", "CSAL-MED"), ("paises", 1, "Berlín", "UE"), ("paises", 2, "Boston", "USA")],
        "lookup_name string, row_no int, clave string, valor string")
    trained = spark.createDataFrame(
        [("Juan", "Pérez", "López", "Inglés"), ("Ana", "Díaz", "Ruiz", "Francés"), ("Eva", "Soto", "Mar", " ")],
        "given_names string, paternal_surname string, maternal_surname string, language string")
    return teaching, languages, degrees, lookups, trained


@pytest.mark.parametrize("corrected", [False, True])
def test_all_indicators(spark, tables, corrected):
    *sources, trained = tables
    rows = faculty.faculty_indicators(faculty.professor_measures(*sources, F.col("row")), trained, corrected).collect()
    medicine = ("MEX", "CSAL-MED", 1, 1, 1, 0, 1.0, 1.0, 1.0, 0.0, 0.0 if corrected else 1.0, 0.0, 1, 0, 0, 0, 5.0, 5.0)
    # Three professors, two of them full-time; one of these is a doctor, of Berlin, and teaches in English.
    start = ("MEX", "ING", 3, 2, 1, 1, 2 / 3, 16 / 24, 0.5)
    plain = (*start, 2.0, 2 / 3, 1.0, 1, 2, 1, 2, 16.0, 24.0)
    by_label = (*start, 1.0, 0.5, 0.5, 1, 1, 1, 1, 16.0, 24.0)
    assert [tuple(r) for r in rows] == [pytest.approx(medicine), pytest.approx(by_label if corrected else plain)]


def test_one_job_writes_codes_and_counts_misses(spark, tables, tmp_path):
    teaching, _, _, lookups, _ = tables
    unknown = teaching.withColumn("hr_area", F.when(F.col("prof_id") == 2, "Artes").when(F.col("prof_id") == 3, None).otherwise(F.col("hr_area")))
    counts = faculty.save_coded_teaching(unknown, lookups, str(tmp_path / "coded"))
    assert counts == {"rows": 5, "misses": 1}
    assert {(r.prof_id, r.hr_area_code) for r in spark.read.parquet(str(tmp_path / "coded")).collect()} == {
        (1, "ING"), (2, "OTRO"), (3, "OTRO"), (4, "CSAL-MED")}
