"""Sheet-level operators on the long ``cells`` table.

A sheet's *header row* is its first row with a cell in column 0; *data rows* are later rows
that also have a cell in column 0 (rows without one are titles or filler that sheet readers
skip).  Everything here is an aggregate, window or equi-join keyed by ``(path, sheet_idx)``
or by the row key ``(path, sheet_idx, row_idx)``, so no sheet is ever gathered into one
task: a workbook holding a third of the corpus spreads over as many tasks as its rows need.
What is known per sheet, and the few rows without a first cell, are saved and sent to the
cells, which then need no shuffle to be marked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions import cells as cellf
from sheetwise.functions import text
from sheetwise.session import saved_side

SHEET_KEY = ["path", "sheet_idx"]
ROW_KEY = ["path", "sheet_idx", "row_idx"]
CELL_KEY = ["path", "sheet_idx", "row_idx", "col_idx"]


def non_marker(cells: DataFrame) -> DataFrame:
    """Cells proper, without the marker rows of empty sheets."""
    return cells.filter(F.col("row_idx").isNotNull() & F.col("col_idx").isNotNull())


def sheet_catalog(cells: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """Every sheet of every workbook, empty ones included, ordered by file then position;
    with ``positions``, only the sheets at those 0-based positions.

    Columns: path, sheet_idx, sheet, n_sheets (plus the order is by file_ord, sheet_idx)."""
    if positions is not None:
        cells = cells.filter(F.col("sheet_idx").isin(*positions))
    # The sheet name and count belong to (path, sheet_idx); grouping on them keeps the
    # aggregate buffers fixed-width (a hash aggregate rather than a sort aggregate).
    return (
        cells.groupBy(*SHEET_KEY, "sheet", "n_sheets")
        .agg(F.min("file_ord").alias("file_ord"))
        .orderBy("file_ord", "sheet_idx", "path")
        .select("path", "sheet_idx", "sheet", "n_sheets")
    )


def header_rows(cells: DataFrame) -> DataFrame:
    """``(path, sheet_idx, header_row)``: the smallest row with a cell in column 0.

    One row per sheet that has one; partial aggregation keeps the shuffle at one row per
    sheet and task."""
    return (
        non_marker(cells)
        .filter(F.col("col_idx") == 0)
        .groupBy(*SHEET_KEY)
        .agg(F.min("row_idx").alias("header_row"))
    )


#: Rows of a sheet that meet its header row in one task.
BLOCK_ROWS = 10_000


def _after_header(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` below their sheet's header row, with ``header_row``.

    The header row is repeated for every block of the sheet's rows and joined by block, so a
    large sheet spreads over many tasks even when the header table is too large to
    broadcast."""
    blocks = (
        non_marker(cells).filter(F.col("col_idx") == 0).groupBy(*SHEET_KEY)
        .agg(F.min("row_idx").alias("header_row"), F.max("row_idx").alias("_last"))
        .select(*SHEET_KEY, "header_row", F.explode(F.expr(
            f"sequence(header_row div {BLOCK_ROWS}, _last div {BLOCK_ROWS})")).alias("_block"))
    )
    return (
        rows.withColumn("_block", F.expr(f"row_idx div {BLOCK_ROWS}")).join(saved_side(blocks, "header-blocks"), [*SHEET_KEY, "_block"])
        .filter(F.col("row_idx") > F.col("header_row")).drop("_block")
    )


def marked_cells(cells: DataFrame) -> DataFrame:
    """``cells`` with ``header_row`` and ``anchored`` (whether the row has a cell in column 0),
    for sheets that have a header.  Save the result before several steps that ask for header
    or data cells: on a marked table these are plain filters."""
    marked = with_anchor(cells)
    headers = saved_side(header_rows(cells).select(*(F.col(k).alias(f"_{k}") for k in SHEET_KEY), "header_row"), "header-rows")
    return marked.join(headers, [F.col(k) == F.col(f"_{k}") for k in SHEET_KEY]).drop(*(f"_{k}" for k in SHEET_KEY))


def _is_marked(cells: DataFrame) -> bool:
    return {"header_row", "anchored"} <= set(cells.columns)


def marked(cells: DataFrame) -> DataFrame:
    """``marked_cells`` of a table that may have been marked before."""
    return cells if _is_marked(cells) else marked_cells(cells)


def header_cells(cells: DataFrame) -> DataFrame:
    """Cells of each sheet's header row, with ``header`` as text.

    Columns: path, sheet_idx, sheet, file_ord, header_row, col_idx, kind, s, i, n, b, header."""
    if _is_marked(cells):
        return cells.filter(F.col("row_idx") == F.col("header_row")).select(
            *SHEET_KEY, "sheet", "file_ord", "header_row", "col_idx", *cellf.VALUE_COLUMNS, cellf.cell_text().alias("header"))
    hr = header_rows(cells)
    c = non_marker(cells)
    return (
        c.join(hr, (c.path == hr.path) & (c.sheet_idx == hr.sheet_idx) & (c.row_idx == hr.header_row))
        .select(
            c.path, c.sheet_idx, c.sheet, c.file_ord, hr.header_row, c.col_idx,
            c.kind, c.s, c.i, c.n, c.b,
        )
        .withColumn("header", cellf.cell_text())
    )


def header_catalog(cells: DataFrame) -> DataFrame:
    """Header of every sheet, one row per header cell, the text untrimmed."""
    return header_cells(cells).select(
        "path", "sheet_idx", "sheet", "header_row", "col_idx", "header"
    )


def with_anchor(cells: DataFrame) -> DataFrame:
    """Adds ``anchored``: whether the cell's row has a cell in column 0.

    Only the rows without one are looked up: titles and filler, few beside the data."""
    bare = saved_side(unanchored_rows(cells).select(*(F.col(k).alias(f"_{k}") for k in ROW_KEY)), "unanchored-rows")
    return non_marker(cells).join(bare, [F.col(k) == F.col(f"_{k}") for k in ROW_KEY], "left").withColumn(
        "anchored", F.col("_row_idx").isNull()).drop(*(f"_{k}" for k in ROW_KEY))


def data_cells(cells: DataFrame) -> DataFrame:
    """Cells of data rows: rows after the header row that have a cell in column 0.

    Adds ``header_row``."""
    if _is_marked(cells):
        return cells.filter(F.col("anchored") & (F.col("row_idx") > F.col("header_row"))).drop("anchored")
    return _after_header(with_anchor(cells).filter("anchored").drop("anchored"), cells)


def data_rows(cells: DataFrame) -> DataFrame:
    """``(path, sheet_idx, row_idx)`` of every data row: the column-0 cells after the header."""
    anchors = non_marker(cells).filter(F.col("col_idx") == 0).select(*ROW_KEY)
    return _after_header(anchors, cells).select(*ROW_KEY)


def unanchored_rows(cells: DataFrame) -> DataFrame:
    """Rows with at least one cell but none in column 0, with their cell count."""
    return (
        non_marker(cells)
        .groupBy(*ROW_KEY)
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.max((F.col("col_idx") == 0).cast("int")).alias("has_anchor"),
        )
        .filter(F.col("has_anchor") == 0)
        .drop("has_anchor")
    )


# Inferred column types, by the kinds present among a column's data cells.
_KIND_TYPES = {"int": "bigint", "float": "double", "bool": "boolean", "datetime": "date"}


def column_types(cells: DataFrame) -> DataFrame:
    """``(path, sheet_idx, col_idx, type)`` for every header column.

    Error cells are ignored.  Any string gives ``string``; otherwise int with float gives
    ``double`` (whatever else is present); a single kind gives its type; any other mix, or
    no cells, gives ``string``."""
    hc = header_cells(cells).select("path", "sheet_idx", "col_idx")
    dc = (
        data_cells(cells)
        .filter(F.col("kind") != "error")
        .groupBy("path", "sheet_idx", "col_idx")
        .agg(*[F.max((F.col("kind") == k).cast("int")).alias(f"has_{k}")
               for k in ["string", "int", "float", "bool", "datetime"]])
    )
    j = hc.join(dc, ["path", "sheet_idx", "col_idx"], "left")
    n_kinds = sum(F.coalesce(F.col(f"has_{k}"), F.lit(0)) for k in _KIND_TYPES)
    single = F.lit("string")
    for k, t in _KIND_TYPES.items():
        single = F.when(F.col(f"has_{k}") == 1, F.lit(t)).otherwise(single)
    typ = (
        F.when(F.col("has_string") == 1, F.lit("string"))
        .when((F.col("has_int") == 1) & (F.col("has_float") == 1), F.lit("double"))
        .when(n_kinds == 1, single)
        .otherwise(F.lit("string"))
    )
    return j.select("path", "sheet_idx", "col_idx", typ.alias("type"))


def typed_sheet_values(cells: DataFrame) -> DataFrame:
    """Every sheet as a typed table in long form: one row per data row and header column.

    Each data row's cells are gathered into a short list (the only shuffle of all cells), the
    sheet's header columns with their types are attached per sheet, and the header array is
    exploded.  Missing cells and cells that do not match the column type are null."""
    cells = marked(cells)
    hc = header_cells(cells).select("path", "sheet_idx", "col_idx", "header")
    types = column_types(cells)
    cols = (
        hc.join(types, ["path", "sheet_idx", "col_idx"])
        .groupBy(*SHEET_KEY)
        .agg(F.collect_list(F.struct("col_idx", "header", "type")).alias("columns"))
    )
    rows = (
        data_cells(cells)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("col_idx", "kind", "s", "i", "n", "b")).alias("cells"))
    )
    out = (
        rows.join(saved_side(cols, "sheet-columns"), SHEET_KEY)
        .select(*ROW_KEY, "cells", F.explode("columns").alias("c"))
        .select(
            *ROW_KEY,
            F.col("c.col_idx").alias("col_idx"),
            F.col("c.header").alias("header"),
            F.col("c.type").alias("type"),
            F.try_element_at(
                F.filter("cells", lambda x: x["col_idx"] == F.col("c.col_idx")), F.lit(1)
            ).alias("v"),
        )
    )
    kind, t = F.col("v.kind"), F.col("type")
    return out.select(
        *ROW_KEY, "col_idx", "header", "type",
        F.when((t == "string") & (kind == "string"), text.squish(F.col("v.s"))).alias("s"),
        F.when((t == "bigint") & (kind == "int"), F.col("v.i")).alias("l"),
        F.when(((t == "double") & (kind == "float")) | ((t == "date") & (kind == "datetime")),
               F.col("v.n")).alias("d"),
        F.when((t == "boolean") & (kind == "bool"), F.col("v.b")).alias("b"),
    )


def error_cells_report(cells: DataFrame) -> DataFrame:
    """Error cells with the header above them; null when the error is in or above the
    header row or the header row has no cell in that column."""
    errs = non_marker(cells).filter(F.col("kind") == "error").select(*CELL_KEY, F.col("s").alias("error"))
    hc = header_cells(cells).select("path", "sheet_idx", "col_idx", "header_row", "header")
    j = errs.join(hc, ["path", "sheet_idx", "col_idx"], "left")
    return j.select(
        *CELL_KEY,
        F.when(F.col("row_idx") > F.col("header_row"), F.col("header")).alias("header"),
        "error",
    )


# Largest valid spreadsheet serial day (9999-12-31).
MAX_SERIAL = 2958465


def serial_to_date(n: Column) -> Column:
    """Spreadsheet serial day number to a date (1900 system).

    Day 0 is 1899-12-30, and serials below 60 gain one more day because the 1900 system
    counts a 29 February 1900 that never existed; out-of-range or null serials give
    1900-01-01."""
    whole = F.floor(n).cast("int")
    base = F.lit("1899-12-30").cast("date")
    valid = n.isNotNull() & (n >= 0) & (n <= MAX_SERIAL)
    return (
        F.when(valid & (n < 60), F.date_add(base, whole + 1))
        .when(valid, F.date_add(base, whole))
        .otherwise(F.lit("1900-01-01").cast("date"))
    )


def serial_dates(cells: DataFrame) -> DataFrame:
    """Every datetime cell with its calendar date."""
    return (
        non_marker(cells)
        .filter(F.col("kind") == "datetime")
        .select(*CELL_KEY, serial_to_date(F.col("n")).alias("date"))
    )


# Names of auxiliary sheets, in lower case, as regular expressions.
HIDDEN_NAME = rf"^{text.UNICODE_SPACE}*desp"
AUXILIARY_NAME = rf"(?s){HIDDEN_NAME}|glosario|siglas|diccionario|datos|cat.*logo|logo.*cat"


def output_sheet(sheet: Column) -> Column:
    """Sheets that consolidation writes: all but names starting with ``desp``."""
    return ~F.lower(sheet).rlike(HIDDEN_NAME)


def signature_sheet(sheet: Column, n_sheets: Column) -> Column:
    """Sheets that count for a layout signature: not auxiliary by name.

    Auxiliary: starts with ``desp``; contains ``glosario``, ``siglas``, ``diccionario`` or
    ``datos``; contains both ``cat`` and ``logo``; or contains ``hoja`` in a workbook of
    several sheets."""
    name = F.lower(sheet)
    return ~F.when(n_sheets > 1, name.rlike(f"{AUXILIARY_NAME}|hoja")).otherwise(name.rlike(AUXILIARY_NAME))


def sheet_filter_rules(cells: DataFrame) -> DataFrame:
    """For each sheet: whether it counts for layout signatures and whether it is written."""
    sheets = cells.select(*SHEET_KEY, "sheet", "n_sheets").distinct()
    return sheets.select(
        "path", "sheet_idx", "sheet",
        signature_sheet(F.col("sheet"), F.col("n_sheets")).alias("for_signature"),
        output_sheet(F.col("sheet")).alias("for_output"),
    )


def select_sheet(cells: DataFrame, path: str, name_contains: str) -> DataFrame:
    """Cells of the first sheet (lowest ``sheet_idx``) of one workbook whose lowercased name
    contains a text.  The filter on ``path`` pushes into the scan."""
    wb = cells.filter((F.col("path") == path) & F.lower(F.col("sheet")).contains(name_contains.lower()))
    first = wb.groupBy("path").agg(F.min("sheet_idx").alias("sheet_idx"))
    return wb.join(first, ["path", "sheet_idx"], "left_semi")


def _anchored_pairs(sheet_cells: DataFrame) -> DataFrame:
    """Rows with a cell in column 0, with their column-0 and column-1 cells side by side."""
    c = non_marker(sheet_cells).filter(F.col("col_idx").isin(0, 1))
    return (
        c.groupBy(*ROW_KEY)
        .agg(
            F.max(F.when(F.col("col_idx") == 0, F.struct(*cellf.VALUE_COLUMNS))).alias("c0"),
            F.max(F.when(F.col("col_idx") == 1, F.struct(*cellf.VALUE_COLUMNS))).alias("c1"),
        )
        .filter(F.col("c0").isNotNull())
    )


def read_lookup(sheet_cells: DataFrame) -> DataFrame:
    """``(key, value)`` from a sheet's first two columns, as stored text.

    Every row with a cell in column 0 counts, the first included; on a repeated key the
    later row wins."""
    p = _anchored_pairs(sheet_cells)
    key = cellf.cell_text("c0.kind", "c0.s", "c0.i", "c0.n", "c0.b")
    val = cellf.cell_text("c1.kind", "c1.s", "c1.i", "c1.n", "c1.b")
    return (
        p.select(key.alias("key"), val.alias("value"), "row_idx")
        .groupBy("key")
        .agg(F.max_by("value", "row_idx").alias("value"))
    )


# Texts that read as "yes" in a flag column (lowercased); "0" counts as yes.
TRUE_WORDS = ["si", "sí", "0"]


def read_flag_table(sheet_cells: DataFrame, true_words: list[str] | None = None) -> DataFrame:
    """``(key, active)`` from a sheet's first two columns.

    A number is true when non-zero; text is true when its lowercase form is one of
    ``true_words``; a boolean keeps its value; a missing flag is false.  The later row wins
    on a repeated key."""
    words = true_words or TRUE_WORDS
    p = _anchored_pairs(sheet_cells)
    key = cellf.cell_text("c0.kind", "c0.s", "c0.i", "c0.n", "c0.b")
    k = F.col("c1.kind")
    flag = (
        F.when(k == "string", F.lower(F.col("c1.s")).isin(*words))
        .when(k.isin("float", "datetime"), F.col("c1.n") != 0)
        .when(k == "int", F.col("c1.i") != 0)
        .when(k == "bool", F.col("c1.b"))
        .otherwise(F.lit(False))
    )
    return (
        p.select(key.alias("key"), F.coalesce(flag, F.lit(False)).alias("active"), "row_idx")
        .groupBy("key")
        .agg(F.max_by("active", "row_idx").alias("active"))
    )


def rows_by_position(cells: DataFrame, positions: list[int], names: list[str]) -> DataFrame:
    """Data rows as text columns picked by 0-based column position: one row per data row
    with ``path``, ``file_ord``, ``sheet_idx``, ``row_idx`` and one column per position,
    named by ``names``.  A missing cell gives ``""``; values are the cells' stored text (no
    squishing), as a projection of the raw sheet."""
    dc = data_cells(cells).filter(F.col("col_idx").isin(*positions)).withColumn("_t", cellf.cell_text())
    # A short list per row (an object hash aggregate) instead of one string max per column.
    wide = dc.groupBy("path", "file_ord", "sheet_idx", "row_idx").agg(
        F.collect_list(F.struct("col_idx", "_t")).alias("_cells")
    )

    def pick(p: int) -> Column:
        hit = F.filter("_cells", lambda x: x["col_idx"] == F.lit(p))
        return F.coalesce(F.try_element_at(hit, F.lit(1))["_t"], F.lit(""))

    return wide.select("path", "file_ord", "sheet_idx", "row_idx",
                       *[pick(p).alias(n) for p, n in zip(positions, names)])


def select_by_header(cells: DataFrame, headers: list[str]) -> DataFrame:
    """Data rows projected by exact header name, as text: one row per data row with
    ``path``, ``sheet_idx``, ``row_idx`` and one column per requested header.  Each sheet's
    own header row decides which column a name picks (the first one when a name repeats);
    a name the sheet lacks, or a missing cell, gives ``""``.  An empty list stands for all
    header names, in the order of their columns; only these names are collected."""
    if not headers:
        names = header_cells(cells).filter(F.col("header").isNotNull()).groupBy("header").agg(F.min(F.struct("col_idx", "file_ord", "path", "sheet_idx")).alias("at"))
        headers = [r.header for r in names.orderBy("at").collect()]
    hc = (
        header_cells(cells).filter(F.col("header").isin(*headers))
        .groupBy("path", "sheet_idx", "header").agg(F.min("col_idx").alias("col_idx"))
    )
    dc = data_cells(cells).withColumn("_t", cellf.cell_text()).select(*CELL_KEY, "_t")
    picked = dc.join(hc, ["path", "sheet_idx", "col_idx"])
    rows = data_rows(cells)
    wide = picked.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("header", "_t")).alias("_cells"))

    def pick(h: str) -> Column:
        hit = F.filter("_cells", lambda x: x["header"] == F.lit(h))
        return F.coalesce(F.try_element_at(hit, F.lit(1))["_t"], F.lit(""))

    return rows.join(wide, ROW_KEY, "left").select(*ROW_KEY, *[pick(h).alias(h) for h in headers])


def requested_columns(cells: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """``(path, sheet_idx, sheet, position, header, col_idx)``: where each sheet has the headers
    of a list, by exact text and the first column if several match; ``col_idx`` is null where the
    sheet lacks one.  An empty list stands for all of a sheet's header cells in column order."""
    found = header_cells(cells).select(*SHEET_KEY, "sheet", "col_idx", F.coalesce("header", F.lit("")).alias("header"))
    if not headers:
        place = F.row_number().over(Window.partitionBy(*SHEET_KEY).orderBy("col_idx")) - 1
        return found.select(*SHEET_KEY, "sheet", place.alias("position"), "header", "col_idx")
    listed = found.select(*SHEET_KEY, "sheet").distinct().select(
        *SHEET_KEY, "sheet", F.posexplode(F.array(*map(F.lit, headers))).alias("position", "header"))
    return listed.join(found.groupBy(*SHEET_KEY, "header").agg(F.min("col_idx").alias("col_idx")), [*SHEET_KEY, "header"], "left").select(
        *SHEET_KEY, "sheet", "position", "header", "col_idx")


def projected_values(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Data rows under ``requested_columns``, in long form: ``(path, sheet_idx, sheet, row_idx,
    position, header, col_idx, value)``, one row for each data row and column.  Values are stored
    text; a missing cell or column gives ``""``."""
    lists = columns.groupBy(*SHEET_KEY, "sheet").agg(F.collect_list(F.struct("position", "header", "col_idx")).alias("columns"))
    rows = data_cells(cells).groupBy(*ROW_KEY).agg(F.collect_list(F.struct("col_idx", cellf.cell_text().alias("text"))).alias("cells"))
    value = F.try_element_at(F.filter("cells", lambda c: c["col_idx"] == F.col("c.col_idx")), F.lit(1))["text"]
    return rows.join(lists, SHEET_KEY).select(*ROW_KEY, "sheet", "cells", F.explode("columns").alias("c")).select(
        *SHEET_KEY, "sheet", "row_idx", "c.position", "c.header", "c.col_idx", F.coalesce(value, F.lit("")).alias("value"))


def unique_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct tuples of text columns, in byte order (``"10"`` before ``"9"``)."""
    return df.select(*columns).distinct().orderBy(*columns)


_SPARK_TYPES = {"string": "s", "bigint": "l", "double": "d", "boolean": "b", "date": "d"}


def read_sheet(cells: DataFrame, path: str, sheet: str | int | None = None, name_contains: str | None = None) -> DataFrame:
    """One sheet of one workbook as a wide typed DataFrame.

    The sheet is chosen by exact name, by 0-based position, or as the first whose
    lowercased name contains ``name_contains`` (the first sheet when nothing is given).
    Column names are the header texts; with repeated names the last column wins, and names
    that differ only by case get a numeric suffix so that Spark can tell them apart.
    Column types are inferred as in :func:`column_types`; cells that do not match their
    column's type are null, and dates come back as dates.  Only the header row and its
    types (one short list) are collected to build the schema; the rows stay distributed."""
    wb = cells.filter(F.col("path") == path)
    if isinstance(sheet, int):
        wb = wb.filter(F.col("sheet_idx") == sheet)
    elif isinstance(sheet, str):
        wb = wb.filter(F.col("sheet") == sheet)
    else:
        if name_contains is not None:
            wb = wb.filter(F.lower(F.col("sheet")).contains(name_contains.lower()))
        first = wb.groupBy("path").agg(F.min("sheet_idx").alias("sheet_idx"))
        wb = wb.join(first, ["path", "sheet_idx"], "left_semi")
    long = typed_sheet_values(wb)
    layout = (
        header_cells(wb).select("col_idx", "header")
        .join(column_types(wb).select("col_idx", "type"), "col_idx")
        .orderBy("col_idx")
        .collect()
    )
    # Repeated names: the last column wins.  Case-only differences get a suffix.
    by_name: dict[str, tuple[int, str]] = {}
    for r in layout:
        by_name[r.header] = (r.col_idx, r.type)
    seen: dict[str, int] = {}
    columns = []
    for name, (col_idx, typ) in sorted(by_name.items(), key=lambda kv: kv[1][0]):
        key = name.lower()
        seen[key] = seen.get(key, 0) + 1
        out_name = name if seen[key] == 1 else f"{name}_{seen[key]}"
        columns.append((out_name, col_idx, typ))
    rows = long.groupBy("row_idx").agg(
        F.collect_list(F.struct("col_idx", "s", "l", "d", "b")).alias("_v")
    )

    def value(col_idx: int, typ: str) -> Column:
        hit = F.try_element_at(F.filter("_v", lambda x: x["col_idx"] == F.lit(col_idx)), F.lit(1))
        v = hit[_SPARK_TYPES[typ]]
        return F.when(v.isNotNull(), serial_to_date(v)) if typ == "date" else v

    return rows.orderBy("row_idx").select(*[value(c, t).alias(n) for n, c, t in columns])
