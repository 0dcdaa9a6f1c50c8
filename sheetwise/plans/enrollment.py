"""Enrolment relations: stack the yearly enrolment banner reports of a corpus, recode the
study level, give every (broad, specific, detailed field, level) combination a relation id,
and keep the complete rows of mapped institutions at active levels.

A banner report's first sheet has a title (row 0), a banner ``Ciclo escolar YYYY-YYYY ...``
(row 1), a note (row 2), the header (row 3) and data from row 4.  The first report's header
names every report's columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import cells as cellf
from sheetwise.functions import text
from sheetwise.operators import sheets
from sheetwise.operators.numbering import number_rows
from sheetwise.plans.corpus import CONFIG_WORKBOOK, INSTITUTION_SHEET, LEVEL_SHEET, load_cells
from sheetwise.session import saved_side

REPORT_PREFIX = "Matricula"
BANNER_ROW, HEADER_ROW = 1, 3
BANNER_MARKER = "Ciclo escolar "
# Report cells that one task sorts into rows at a time.
CELLS_IN_TASK = 2_000_000
INSTITUTION = "NOMBRE INSTITUCIÓN"
FIELDS = ["CAMPO AMPLIO DE FORMACIÓN", "CAMPO ESPECÍFICO DE FORMACIÓN", "CAMPO DETALLADO DE FORMACIÓN"]
LEVEL = "NIVEL DE ESTUDIOS"
# Study levels: the two undergraduate variants become one; any other value is an error.
LEVEL_RECODE = {
    "DOCTORADO": "DOCTORADO",
    "ESPECIALIDAD": "ESPECIALIDAD",
    "MAESTRÍA": "MAESTRÍA",
    "TÉCNICO SUPERIOR": "TÉCNICO SUPERIOR",
    "LICENCIATURA EN EDUCACIÓN NORMAL": "LICENCIATURA",
    "LICENCIATURA UNIVERSITARIA Y TECNOLÓGICA": "LICENCIATURA",
}
EXCLUDED_ALIAS = "Otras"


def recode_closed(c, mapping: dict[str, str]):
    """Recode over a closed domain; a value outside it stops the job, naming the value.
    A missing value stays missing (such rows are dropped later as incomplete)."""
    out = F.raise_error(F.concat(F.lit("unknown study level: "), c))
    for k, v in reversed(list(mapping.items())):
        out = F.when(c == k, F.lit(v)).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out)


def report_rows(cells: DataFrame, header_names: dict[int, str]) -> DataFrame:
    """One wide row per data row of every report, columns named by their index in
    ``header_names``, plus ``Ciclo``, ``file_ord`` and ``row_idx``.  The cells are dealt to as
    many tasks as their number asks for before they are sorted into rows.

    A report without a text banner has the school year ``NONE``; a text banner that names no
    year stops the job."""
    c = sheets.non_marker(cells).withColumn("t", cellf.cell_text())
    banner = (
        c.filter((F.col("row_idx") == BANNER_ROW) & (F.col("col_idx") == 0))
        .select("path", F.when(F.coalesce(F.col("kind") != "string", F.lit(True)) | F.col("s").isNull(), F.lit("NONE")).when(
            F.col("s").startswith(BANNER_MARKER), F.expr(f"substring(s, {len(BANNER_MARKER) + 1}, 9)"),
        ).otherwise(F.raise_error(F.concat(F.lit("report banner without a school year: "), "path"))).alias("Ciclo"))
    )
    data = c.filter(F.col("row_idx") > HEADER_ROW)
    row = ["path", "file_ord", "row_idx"]
    tasks = max(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-data.count() // CELLS_IN_TASK))
    wide = data.select(*row, "col_idx", "t").repartition(tasks, *row).groupBy(*row).agg(*[
        F.max(F.when(F.col("col_idx") == k, F.col("t"))).alias(name) for k, name in header_names.items()
    ])
    return wide.join(saved_side(banner, "report-banners"), "path", "left").withColumn("Ciclo", F.coalesce("Ciclo", F.lit("NONE")))


def first_seen_ids(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``Relacion``: the 0-based position, across files then rows, of the first row with the
    same key values.  Rows without a first key are left out and not counted.  Blocks of rows are
    numbered by different tasks, so a report with most of the rows spreads like any other."""
    numbered = number_rows(rows.filter(F.coalesce(F.col(keys[0]), F.lit("")) != ""), ["file_ord", "path", "row_idx"], out="_pos")
    first = numbered.groupBy(*keys).agg(F.min("_pos").alias("Relacion")).select(
        *[F.col(k).alias(f"_f{i}") for i, k in enumerate(keys)], "Relacion"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_f{i}")) for i, k in enumerate(keys)]
    return numbered.join(first, cond).drop(*[f"_f{i}" for i in range(len(keys))], "_pos")


def enrollment_table(cells: DataFrame, aliases: DataFrame, levels: DataFrame, report_prefix: str = REPORT_PREFIX) -> DataFrame:
    """The stacked, filtered enrolment table with its relation ids."""
    name = F.regexp_extract("path", r"[^/]*$", 0)
    # Names are judged once per file.
    paths = saved_side(cells.select("path").distinct().filter(name.startswith(report_prefix)), "report-paths")
    reports = cells.filter(F.col("sheet_idx") == 0).join(paths, "path", "left_semi")
    first = reports.groupBy().agg(F.min(F.struct("file_ord", "path")).alias("f"))
    header = (
        reports.filter(F.col("row_idx") == HEADER_ROW)
        .join(first, (F.col("file_ord") == F.col("f.file_ord")) & (F.col("path") == F.col("f.path")))
        .select("col_idx", cellf.cell_text().alias("h"))
        .orderBy("col_idx")
    )
    # Only the header names (one short row) come to the driver, to name the columns.
    header_names = {r.col_idx: r.h for r in header.collect()}
    rows = report_rows(reports, header_names)
    rows = rows.withColumn(LEVEL, recode_closed(F.col(LEVEL), LEVEL_RECODE))
    rows = first_seen_ids(rows, FIELDS + [LEVEL])
    complete = rows.na.drop("any", subset=list(header_names.values()))
    active = levels.filter(F.col("active")).select(F.col("level").alias("_lvl"))
    kept = complete.join(active, F.trim(F.col(LEVEL)) == F.col("_lvl"), "left_semi")
    al = aliases.filter(F.col("alias") != EXCLUDED_ALIAS).select(F.col("key").alias("_k"), F.col("alias").alias("_a"))
    mapped = kept.join(al, F.trim(F.col(INSTITUTION)) == F.col("_k"))
    out_cols = ["Ciclo"] + [F.col("_a").alias(h) if h == INSTITUTION else F.col(h) for h in header_names.values()] + ["Relacion"]
    return mapped.orderBy("file_ord", "row_idx").select(*out_cols)


def enrollment_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked enrolment reports of mapped institutions at active levels, with relation ids."""
    cells = load_cells(spark, data_dir)
    aliases = sheets.read_lookup(sheets.select_sheet(cells, CONFIG_WORKBOOK, INSTITUTION_SHEET)).withColumnRenamed(
        "value", "alias")
    levels = sheets.read_flag_table(sheets.select_sheet(cells, CONFIG_WORKBOOK, LEVEL_SHEET)).withColumnRenamed(
        "key", "level")
    return enrollment_table(cells, aliases, levels)


PROGRAMME = "PROGRAMA"
OWN_ALIAS = "UAA"


def related_programmes_of(relations: DataFrame, alias: str = OWN_ALIAS) -> DataFrame:
    """``(programme, relation, other_institution, other_programme)``: what other institutions
    offer under the relation ids of one institution's programmes, from an enrolment table.
    Offers are made distinct before they meet, so years and students repeat nothing."""
    offers = relations.select("Relacion", F.col(INSTITUTION).alias("institution"), text.unicode_trim(PROGRAMME).alias("name")).distinct()
    own = offers.filter(F.col("institution") == alias).select(F.col("name").alias("programme"), F.col("Relacion").alias("relation"))
    others = offers.filter(F.col("institution") != alias)
    return own.join(others, F.col("relation") == F.col("Relacion")).select(
        "programme", "relation", F.col("institution").alias("other_institution"), F.col("name").alias("other_programme"))


def related_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programmes that other institutions offer in the field and level of each own programme."""
    return related_programmes_of(enrollment_relations(spark, data_dir))
