"""Extracts that data owners ask for: columns pulled from many workbooks by header, the value
combinations they hold, staff sheets as tidy CSV files, and all records that name a professor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import text
from sheetwise.operators import sheets
from sheetwise.operators.unite import unite_tables
from sheetwise.plans.corpus import load_cells
from sheetwise.session import scratch_path
from sheetwise.sources.tables import read_table

#: Headers wanted from sheets of one name; an empty list stands for all.
REQUESTS = {
    "Becas por programa": ["ID", "Nombre del alumno", "Beca vigente", "Porcentaje de beca"],
    "Seguimiento": [],
}
AWARD_SHEET = "Becas por programa"
AWARD_LABELS = {"Grado Académico": "degree", "Estatus": "status", "Tipo de ayuda": "aid_type"}
STAFF_PREFIX = "Plantilla"


def selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested columns of all workbooks that have such a sheet, as text.  Each workbook and
    header that it lacks is reported in a fresh folder under the shared checkpoint folder."""
    cells, report = load_cells(spark, data_dir), scratch_path(spark, "missing-headers")
    found = None
    for sheet, headers in REQUESTS.items():
        own = cells.filter(F.col("sheet") == sheet)
        columns = sheets.requested_columns(own, headers)
        columns.filter(F.col("col_idx").isNull()).select("path", "sheet", "header").write.mode("append").parquet(report)
        values = sheets.projected_values(own, columns).select("path", "sheet", "row_idx", "position", "header", "value")
        found = values if found is None else found.unionByName(values)
    return found


def unique_value_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of degree, status and aid type in the scholarship sheets, in byte order."""
    cells = load_cells(spark, data_dir).filter(F.col("sheet") == AWARD_SHEET)
    return sheets.unique_values(sheets.select_by_header(cells, list(AWARD_LABELS)).withColumnsRenamed(AWARD_LABELS), list(AWARD_LABELS.values()))


def _tidy(value: Column | str) -> Column:
    return text.tidy_delimiters(text.replace_chars(value, '"', "'"))


def write_sheet_csv(cells: DataFrame, folder: str) -> DataFrame:
    """Write each workbook's sheet in ``cells`` as one CSV file, tidied, its header first, in a
    folder ``path=<workbook>``.  Returns ``(path, place, position)``: the sheet column that each
    column of a file comes from.

    Lines are built where the rows are; the one task that a file needs only puts them in order."""
    columns = sheets.requested_columns(cells)
    values = sheets.projected_values(cells, columns).select("path", "row_idx", "col_idx", "value")
    headers = columns.select("path", F.lit(-1).alias("row_idx"), "col_idx", F.col("header").alias("value"))
    fields = F.transform(F.sort_array(F.collect_list(F.struct("col_idx", _tidy("value").alias("value")))), lambda f: F.concat(F.lit('"'), f["value"], F.lit('"')))
    lines = headers.unionByName(values).groupBy("path", "row_idx").agg(F.array_join(fields, ",").alias("line"))
    lines.repartition("path").sortWithinPartitions("path", "row_idx").drop("row_idx").write.partitionBy("path").option("maxRecordsPerFile", 0).text(folder)
    return columns.select("path", F.col("position").alias("place"), F.col("col_idx").alias("position"))


def staff_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sheet of every staff workbook, exported as tidy CSV files and read back from
    them: one row for each data row and column."""
    cells = load_cells(spark, data_dir).filter((F.col("sheet_idx") == 0) & F.regexp_extract("path", "[^/]*$", 0).startswith(STAFF_PREFIX))
    folder = scratch_path(spark, "staff-csv")
    places = write_sheet_csv(cells, folder).checkpoint()
    width = places.agg(F.max("place")).first()[0]
    names = [f"_{i}" for i in range((-1 if width is None else width) + 1)]
    if not names:
        return spark.createDataFrame([], "path string, line long, position int, header string, value string")
    schema = ", ".join(f"{n} string" for n in [*names, "path"])
    reader = spark.read.schema(schema).option("escape", '"').option("multiLine", True).option("emptyValue", "").option("mode", "PERMISSIVE")
    # A file is read by one task in its order, so these ids rise with its lines.  Empty fields come
    # back as null, though none was written.
    read = reader.csv(folder).select("path", F.monotonically_increasing_id().alias("at"), F.array(*(F.coalesce(n, F.lit("")) for n in names)).alias("fields")).checkpoint()
    first = read.groupBy("path").agg(F.min("at").alias("first"))
    heads = read.join(first, "path").filter("at = first").select("path", "first", F.posexplode("fields").alias("place", "header")).join(
        places, ["path", "place"]).groupBy("path", "first").agg(F.collect_list(F.struct("place", "position", "header")).alias("columns"))
    return read.join(heads, "path").filter("at > first").select("path", (F.col("at") - F.col("first")).alias("line"), "fields", F.explode("columns").alias("c")).select(
        "path", "line", "c.position", "c.header", F.get("fields", F.col("c.place")).alias("value"))


def staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that names a professor, from all staff tables under common headers, for
    audits of one person across them."""
    return unite_tables({name: read_table(spark, data_dir, name) for name in ("staff_roster", "teaching_load", "class_languages", "staff_degrees")})
