"""Workbook consolidation jobs over a decoded corpus (``wb_cells``).

Files are grouped by name family and layout similarity; every group of more than one file
is unioned sheet by sheet under unified headers, without filler rows.  The whole job writes
a manifest workbook, one workbook per group and one discards workbook per group.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import consolidate as cons
from sheetwise.operators import sheets
from sheetwise.plans.corpus import load_cells
from sheetwise.session import scratch_path
from sheetwise.sources import workbooks


class Consolidation:
    """The steps of one consolidation run over a cells table, shared by all that need them.

    Each step is computed when first asked for and saved as Parquet in a fresh folder under the
    shared checkpoint folder.  Later steps start from the saved table, so plans stay short,
    sizes are known when joins are planned, and nothing stays cached in the session."""

    def __init__(self, spark: SparkSession, cells: DataFrame):
        self.spark = spark
        self.cells = cells
        self.folder = scratch_path(spark, "consolidation-steps")

    def _saved(self, name: str, step: DataFrame) -> DataFrame:
        step.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def families(self) -> DataFrame:
        return self._saved("families", cons.file_families(self.cells))

    @cached_property
    def signatures(self) -> DataFrame:
        return self._saved("signatures", cons.layout_signatures(self.cells, self.families))

    @cached_property
    def layouts(self) -> DataFrame:
        return self._saved("layouts", cons.family_signatures(self.families, self.signatures))

    @cached_property
    def edges(self) -> DataFrame:
        return self._saved("edges", cons.similarity_edges(self.layouts))

    @cached_property
    def groups(self) -> DataFrame:
        return self._saved("groups", cons.layout_groups(self.spark, self.families, cons.layout_links(self.layouts)))

    @cached_property
    def manifest(self) -> DataFrame:
        return self._saved("manifest", cons.group_manifest(self.groups))

    @cached_property
    def included_sheets(self) -> DataFrame:
        return self._saved("included_sheets", cons.included_sheets(self.cells, self.groups, self.manifest))

    @cached_property
    def included(self) -> DataFrame:
        return self._saved("included", sheets.marked_cells(cons.included_cells(self.cells, self.included_sheets)))

    @cached_property
    def unified(self) -> DataFrame:
        return self._saved("unified", cons.unified_headers(self.included, self.included_sheets))

    @cached_property
    def split(self) -> DataFrame:
        profiles = cons.column_profiles(self.included.drop("group", "sheet_key"))
        return self._saved("split", cons.vacuous_row_split(self.included, profiles))

    @cached_property
    def consolidated(self) -> DataFrame:
        return self._saved("consolidated", cons.consolidated_cells(self.included, self.unified, self.split))


def _run(spark: SparkSession, data_dir: str) -> Consolidation:
    return Consolidation(spark, load_cells(spark, data_dir))


def file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family name of every workbook."""
    return cons.file_families(load_cells(spark, data_dir)).select("path", "family")


def layout_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout signature of every family: abbreviated headers of its first file's sheets."""
    run = _run(spark, data_dir)
    return run.signatures


def layout_similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of families whose layouts are equal or similar enough to merge."""
    run = _run(spark, data_dir)
    return run.edges


def layout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidation group of every workbook."""
    run = _run(spark, data_dir)
    return run.groups.select("path", "family", "group")


def group_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which workbooks join a group and which are single-file discards; also written as a
    workbook to a fresh folder under the shared checkpoint folder."""
    run = _run(spark, data_dir)
    _log(write_manifest(run, scratch_path(spark, "manifest-workbook")))
    return run.manifest


def unified_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of header names per group and sheet."""
    run = _run(spark, data_dir)
    return run.unified.select("group", "sheet", "position", "header")


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, sheet and column: single-valued, always filled, filled count."""
    return cons.column_profiles(load_cells(spark, data_dir))


def vacuous_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of grouped sheets marked kept or discarded as filler.  Discarded rows are also
    listed in one workbook per group, in a fresh folder under the shared checkpoint folder."""
    run = _run(spark, data_dir)
    _log(write_discards(run, scratch_path(spark, "discard-workbooks")))
    return run.split


def consolidated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept cells of every group member under the group's unified headers; also written as one
    workbook per group to a fresh folder under the shared checkpoint folder."""
    run = _run(spark, data_dir)
    _log(write_groups(run, scratch_path(spark, "group-workbooks")))
    return run.consolidated.drop("file_ord")


MANIFEST_FILE = "grupos"


def _log(written: DataFrame) -> None:
    """Write the files; only the few counts of the list of files are computed here."""
    written.write.format("noop").mode("overwrite").save()


def _listed(kind: str, files: DataFrame) -> DataFrame:
    """One row per written file from one per sheet."""
    return files.groupBy(F.col("_file").alias("name"), "part", "file").agg(
        F.count("*").cast("int").alias("sheets"), F.sum("rows").alias("rows")
    ).select(F.lit(kind).alias("kind"), "name", "part", "file", "sheets", "rows")


def write_manifest(run: Consolidation, folder: str) -> DataFrame:
    """Write the group manifest as one workbook."""
    manifest = run.manifest.withColumn("_file", F.lit(MANIFEST_FILE)).withColumn("_sheet", F.lit(MANIFEST_FILE))
    return _listed("manifest", workbooks.write_table_workbooks(
        manifest, folder, "_file", "_sheet", columns=["Grupo", "Estatus", "Nombre", "Ruta"]))


def write_groups(run: Consolidation, folder: str) -> DataFrame:
    """Write one workbook per included group: one sheet per matched sheet, unified headers
    first, dates as dd/mm/yyyy, error cells empty."""
    return workbooks.write_positioned_workbooks(
        run.consolidated, run.unified.select("group", "sheet", "position", "header"), folder, "group", "sheet",
        order=["file_ord", "path"], row_key=["path", "row_idx"],
    ).select(F.lit("group").alias("kind"), F.col("group").alias("name"), "part", "file", "sheets", "rows")


def write_discards(run: Consolidation, folder: str) -> DataFrame:
    """Write one workbook per group that lists each filler row's path, sheet and row."""
    names = cons.display_sheet_names(run.included_sheets)
    keys = run.included_sheets.select("path", "sheet_idx", "group", "sheet_key")
    rows = (
        run.split.filter(F.col("discarded")).join(keys, ["path", "sheet_idx"]).join(names, ["group", "sheet_key"])
        .select(F.col("group").alias("_file"), F.col("sheet").alias("_sheet"), F.col("path").alias("Ruta"),
                F.col("sheet").alias("Hoja"), F.col("row_idx").alias("Fila"))
    )
    return _listed("discards", workbooks.write_table_workbooks(
        rows, folder, "_file", "_sheet", columns=["Ruta", "Hoja", "Fila"]))


def write_consolidation(run: Consolidation, out_root: str) -> DataFrame:
    """Write the manifest, the group workbooks and the discards, each kind in a folder of its
    own.  Returns one row per written file: ``(kind, name, part, file, sheets, rows)``."""
    return write_manifest(run, f"{out_root}/manifest").unionByName(write_groups(run, f"{out_root}/groups")).unionByName(
        write_discards(run, f"{out_root}/discards"))


def consolidate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole consolidation job: group workbooks by name and layout and write the
    manifest, the consolidated group workbooks and the discards, into a fresh folder under
    the shared checkpoint folder.  The list of written files is returned as saved, so the
    files are written once however often it is read."""
    run = _run(spark, data_dir)
    out = scratch_path(spark, "consolidated")
    write_consolidation(run, out).write.parquet(out + "/written")
    return spark.read.parquet(out + "/written")


# SQL statement of the family job (DuckDB dialect), used by tests.  DuckDB's ``left`` and
# ``substring`` count characters and ``strlen`` counts bytes; they agree on ASCII names.
FILE_FAMILIES_SQL = r"""
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM wb_cells),
s AS (SELECT path, name,
             CASE WHEN contains(name, '.') THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS stem
      FROM p),
c AS (SELECT *, rtrim(left(stem, greatest(strlen(stem) - 5, 0)), '_') AS c1 FROM s),
d AS (SELECT *, rtrim(left(c1, greatest(strlen(c1) - 3, 0)), '_') AS c2 FROM c)
SELECT path,
       CASE WHEN strlen(name) <= 9 THEN name
            WHEN strlen(stem) > 5 AND substring(stem, strlen(stem) - 2, 1) = '-'
                 THEN CASE WHEN c2 = '' THEN stem ELSE c2 END
            ELSE stem END AS family
FROM d
"""
