"""Jobs over a decoded workbook corpus (the ``wb_cells`` table): catalogs, headers, types,
data-quality reports and the configuration lookups kept in a workbook.

Each job is a function of ``(spark, data_dir)`` that reads ``<data_dir>/wb_cells.parquet``
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.operators import sheets
from sheetwise.sources.tables import read_table

CELLS_TABLE = "wb_cells"
# The configuration workbook inside a corpus and the names of its lookup sheets.
CONFIG_WORKBOOK = "config/relaciones.xlsx"
INSTITUTION_SHEET = "uni"
LEVEL_SHEET = "nivel"


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS_TABLE)


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every workbook, in file then sheet order."""
    return sheets.sheet_catalog(load_cells(spark, data_dir))


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header row of every sheet, one row per header cell, as text."""
    return sheets.header_catalog(load_cells(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every sheet column."""
    return sheets.column_types(load_cells(spark, data_dir))


def typed_sheet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet read as a typed table, in long form."""
    return sheets.typed_sheet_values(load_cells(spark, data_dir))


def unanchored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that sheet readers skip because column 0 is empty."""
    return sheets.unanchored_rows(load_cells(spark, data_dir))


def error_cells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet error cells under their headers, for owners to repair."""
    return sheets.error_cells_report(load_cells(spark, data_dir))


def serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of every date cell."""
    return sheets.serial_dates(load_cells(spark, data_dir))


def sheet_filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sheets count for layout signatures and which are consolidated."""
    return sheets.sheet_filter_rules(load_cells(spark, data_dir))


def institution_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution to alias lookup from the configuration workbook."""
    cfg = sheets.select_sheet(load_cells(spark, data_dir), CONFIG_WORKBOOK, INSTITUTION_SHEET)
    return sheets.read_lookup(cfg).withColumnRenamed("value", "alias")


def level_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active study levels from the configuration workbook."""
    cfg = sheets.select_sheet(load_cells(spark, data_dir), CONFIG_WORKBOOK, LEVEL_SHEET)
    return sheets.read_flag_table(cfg).withColumnRenamed("key", "level")


# SQL statements of the corpus jobs, over a view named wb_cells (DuckDB dialect).  Tests
# compare the Spark jobs with them.

def _cell_text_sql(p: str = "") -> str:
    return (
        f"CASE WHEN {p}kind IN ('string','error') THEN {p}s "
        f"WHEN {p}kind = 'int' THEN CAST({p}i AS VARCHAR) "
        f"WHEN {p}kind IN ('float','datetime') THEN CASE WHEN {p}n = floor({p}n) "
        f"THEN CAST(CAST({p}n AS BIGINT) AS VARCHAR) ELSE CAST({p}n AS VARCHAR) END "
        f"WHEN {p}kind = 'bool' THEN CAST({p}b AS VARCHAR) END"
    )


SHEET_CATALOG_SQL = """
SELECT path, sheet_idx, min(sheet) AS sheet, min(n_sheets) AS n_sheets
FROM wb_cells GROUP BY path, sheet_idx
ORDER BY min(file_ord), sheet_idx, path
"""

_HEADER_ROWS_SQL = """
hr AS (SELECT path, sheet_idx, min(row_idx) AS header_row FROM wb_cells
       WHERE col_idx = 0 AND row_idx IS NOT NULL GROUP BY path, sheet_idx)
"""

HEADER_CATALOG_SQL = f"""
WITH {_HEADER_ROWS_SQL}
SELECT c.path, c.sheet_idx, c.sheet, hr.header_row, c.col_idx, {_cell_text_sql('c.')} AS header
FROM wb_cells c JOIN hr ON c.path = hr.path AND c.sheet_idx = hr.sheet_idx AND c.row_idx = hr.header_row
"""

_DATA_CELLS_SQL = f"""
{_HEADER_ROWS_SQL},
anchor AS (SELECT path, sheet_idx, row_idx FROM wb_cells WHERE col_idx = 0 AND row_idx IS NOT NULL),
dc AS (SELECT c.* FROM wb_cells c
       JOIN hr ON c.path = hr.path AND c.sheet_idx = hr.sheet_idx AND c.row_idx > hr.header_row
       JOIN anchor a ON c.path = a.path AND c.sheet_idx = a.sheet_idx AND c.row_idx = a.row_idx),
hc AS (SELECT c.path, c.sheet_idx, c.col_idx, c.row_idx, {_cell_text_sql('c.')} AS header FROM wb_cells c
       JOIN hr ON c.path = hr.path AND c.sheet_idx = hr.sheet_idx AND c.row_idx = hr.header_row)
"""

COLUMN_TYPES_SQL = f"""
WITH {_DATA_CELLS_SQL},
k AS (SELECT path, sheet_idx, col_idx,
        bool_or(kind = 'string') AS st, bool_or(kind = 'int') AS it, bool_or(kind = 'float') AS fl,
        bool_or(kind = 'bool') AS bo, bool_or(kind = 'datetime') AS dt
      FROM dc WHERE kind <> 'error' GROUP BY path, sheet_idx, col_idx)
SELECT hc.path, hc.sheet_idx, hc.col_idx,
  CASE WHEN k.st THEN 'string'
       WHEN k.it AND k.fl THEN 'double'
       WHEN k.it AND NOT k.bo AND NOT k.dt THEN 'bigint'
       WHEN k.fl AND NOT k.bo AND NOT k.dt THEN 'double'
       WHEN k.bo AND NOT k.dt AND NOT k.it AND NOT k.fl THEN 'boolean'
       WHEN k.dt AND NOT k.bo AND NOT k.it AND NOT k.fl THEN 'date'
       ELSE 'string' END AS type
FROM hc LEFT JOIN k ON hc.path = k.path AND hc.sheet_idx = k.sheet_idx AND hc.col_idx = k.col_idx
"""

UNANCHORED_ROWS_SQL = """
SELECT path, sheet_idx, row_idx, count(*) AS cells FROM wb_cells
WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL
GROUP BY path, sheet_idx, row_idx HAVING NOT bool_or(col_idx = 0)
"""

ERROR_CELLS_REPORT_SQL = f"""
WITH {_DATA_CELLS_SQL}
SELECT e.path, e.sheet_idx, e.row_idx, e.col_idx,
  CASE WHEN e.row_idx > hc.row_idx THEN hc.header END AS header, e.s AS error
FROM wb_cells e LEFT JOIN hc ON e.path = hc.path AND e.sheet_idx = hc.sheet_idx AND e.col_idx = hc.col_idx
WHERE e.kind = 'error'
"""

SERIAL_DATES_SQL = """
SELECT path, sheet_idx, row_idx, col_idx,
  CASE WHEN n IS NULL OR n < 0 OR n > 2958465 THEN DATE '1900-01-01'
       WHEN n < 60 THEN CAST(DATE '1899-12-30' + CAST(floor(n) AS INTEGER) + 1 AS DATE)
       ELSE CAST(DATE '1899-12-30' + CAST(floor(n) AS INTEGER) AS DATE) END AS date
FROM wb_cells WHERE kind = 'datetime'
"""

SHEET_FILTER_RULES_SQL = """
WITH s AS (SELECT path, sheet_idx, min(sheet) AS sheet, min(n_sheets) AS n_sheets,
                  lower(trim(min(sheet))) AS x FROM wb_cells GROUP BY path, sheet_idx)
SELECT path, sheet_idx, sheet,
  NOT (starts_with(x, 'desp') OR contains(x, 'glosario') OR contains(x, 'siglas')
       OR contains(x, 'diccionario') OR contains(x, 'datos')
       OR (contains(x, 'cat') AND contains(x, 'logo'))
       OR (contains(x, 'hoja') AND n_sheets > 1)) AS for_signature,
  NOT starts_with(x, 'desp') AS for_output
FROM s
"""

_CONFIG_ROWS_SQL = """
sh AS (SELECT min(sheet_idx) AS sheet_idx FROM wb_cells
       WHERE path = 'config/relaciones.xlsx' AND contains(lower(sheet), '{needle}')),
cfg AS (SELECT c.* FROM wb_cells c JOIN sh ON c.sheet_idx = sh.sheet_idx
        WHERE c.path = 'config/relaciones.xlsx' AND c.row_idx IS NOT NULL),
r AS (SELECT row_idx,
        max(CASE WHEN col_idx = 0 THEN {text} END) AS k,
        max(CASE WHEN col_idx = 1 THEN {text} END) AS v,
        max(CASE WHEN col_idx = 1 THEN kind END) AS vk,
        max(CASE WHEN col_idx = 1 THEN s END) AS vs,
        max(CASE WHEN col_idx = 1 THEN coalesce(n, i) END) AS vn,
        bool_or(col_idx = 0) AS anchored
      FROM cfg GROUP BY row_idx)
"""

INSTITUTION_ALIASES_SQL = (
    "WITH " + _CONFIG_ROWS_SQL.format(needle="uni", text=_cell_text_sql())
    + " SELECT k AS key, arg_max(v, row_idx) AS alias FROM r WHERE anchored GROUP BY k"
)

LEVEL_FLAGS_SQL = (
    "WITH " + _CONFIG_ROWS_SQL.format(needle="nivel", text=_cell_text_sql())
    + """ SELECT k AS level, arg_max(coalesce(CASE WHEN vk = 'string' THEN lower(vs) IN ('si', 'sí', '0')
                                           WHEN vk IN ('float', 'int') THEN vn <> 0 END, false), row_idx) AS active
          FROM r WHERE anchored GROUP BY k"""
)
