"""CSV sink and source with the conventions of spreadsheet extracts.

Written files have a header line and every non-null field is quoted; a null is an empty,
unquoted field, so it reads back as null while an empty text reads back as empty text.
Optionally ``"`` inside text is replaced by ``'`` so that downstream tools that do not
understand doubled quotes still parse the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a missing field while reading; no text in the files may equal it.
_MISSING = "\x00"


def write_csv(df: DataFrame, path: str, replace_dquote: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV files under ``path``: every non-null field quoted, nulls
    empty and unquoted.

    Each task writes its own part file, headed by the column names, so the write scales with
    the partitions; Spark's commit protocol moves finished parts into place, which keeps
    retried tasks safe.  Lines are built by expressions, because Spark's own CSV writer quotes
    nulls too; it only writes the header of an empty table."""
    if df.isEmpty():
        df.write.mode(mode).option("header", True).option("quoteAll", True).csv(path)
        return

    def quoted(value: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit("'" if replace_dquote else '""')), F.lit('"'))

    line = F.concat_ws(",", *[F.coalesce(quoted(F.col(f"`{c}`").cast("string")), F.lit("")) for c in df.columns])
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns) + "\n"
    # The lower 33 bits of the generated ids count a partition's rows from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.concat(F.when(first, F.lit(header)).otherwise(F.lit("")), line).alias("line"))
    lines.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def _widen(dt: T.DataType) -> T.DataType:
    """Inferred integers become 64-bit and inferred decimals doubles, as extracts expect."""
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dt, T.DecimalType):
        return T.DoubleType()
    return dt


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read headed CSV.  Unquoted empty fields are null, quoted ones empty text, and quoted
    text may hold line breaks, so one task reads a file.  Without a schema, types are inferred from all rows (one extra
    pass over the files) and integers are widened to 64 bits; the data pass then uses the
    widened schema, so no cast is needed afterwards."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", _MISSING)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is None:
        inferred = reader.option("inferSchema", True).option("samplingRatio", 1.0).csv(paths).schema
        schema = T.StructType([T.StructField(f.name, _widen(f.dataType), True) for f in inferred.fields])
    return reader.schema(schema).csv(paths)
