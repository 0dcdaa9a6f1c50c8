"""Scholarship extract and researcher roster on small made-up inputs."""

from __future__ import annotations


from sheetwise.plans import researchers, scholarship_extract


def award_row(inst, degree, sid, name, aid, pct):
    row = [None] * 24
    row[0], row[2], row[8], row[14], row[19], row[21] = inst, degree, sid, name, aid, pct
    row[1] = "MEX"
    return row


def test_roster_document_flag(spark):
    # Made-up staff and registry rows.
    staff = spark.createDataFrame(
        [(1, "PÉREZ  LÓPEZ, JUAN", "MEX", "ING", "2024"), (2, "Ruiz, Ana", "MEX", "ING", "2024"),
         (1, "PÉREZ  LÓPEZ, JUAN", "MEX", "ING", "2024")],
        "prof_id long, prof_name string, campus string, school string, period string",
    )
    registry = spark.createDataFrame(
        [("10", "PEREZ LOPEZ,JUAN", "1", "2027", "2024"), ("11", "RUIZ, ANA", "", "2026", "2023")],
        "cvu string, researcher_name string, level string, valid_until string, period string",
    )
    rows = researchers.roster(staff, registry).collect()
    assert [(r["Id Profesor"], r["CVU"], r["Nivel"], r["Documento Vigente"]) for r in rows] == [
        (1, "10", "1", "No"), (2, None, None, ""),
    ]
    assert rows[0]["Fin de vigencia"] == 2027
    assert rows[0]["Nombre"] == "PÉREZ LÓPEZ,JUAN"
