"""Stacking typed tables whose headers and column types differ."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions import cells as cellf

#: Types from narrow to wide.  A type widens to the right within its row; types of different rows
#: meet only in text.
_LADDERS = (
    (T.BooleanType(),),
    (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.DoubleType()),
    (T.DateType(), T.TimestampNTZType()),
)
#: Largest magnitude up to which a double holds every whole number.
EXACT_IN_DOUBLE = 2**53


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that both widen to.  A column without a type takes the other's; a
    float counts as a double."""
    a, b = (T.DoubleType() if isinstance(t, T.FloatType) else t for t in (a, b))
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    for ladder in _LADDERS:
        if a in ladder and b in ladder:
            return max(a, b, key=ladder.index)
    return T.StringType()


def _widened(value: Column, kind: T.DataType, wanted: T.DataType) -> Column:
    if isinstance(wanted, T.StringType) and isinstance(kind, (T.FloatType, T.DoubleType)):
        return cellf.number_text(value.cast("double"))
    return value.cast(wanted)


def _inexact(table: DataFrame, columns: list[str]) -> set[str]:
    """Those of the 64-bit columns that hold a number which a double would change."""
    if not columns:
        return set()
    found = table.agg(*(F.max(F.abs(F.col(f"`{c}`").cast("decimal(20,0)")) > EXACT_IN_DOUBLE) for c in columns)).first()
    return {c for c, large in zip(columns, found) if large}


def unite_tables(tables: Mapping[str, DataFrame], source: str = "source") -> DataFrame:
    """All rows of ``tables``, with the name of each row's table in ``source``.

    Columns are matched by header, ignoring case and extra white space; the first spelling and
    place win, and a header that repeats within a table stands for its last column.  Each column
    gets the narrowest type that holds all tables' values: numbers stay numbers, unlike types
    become text, and 64-bit numbers meet doubles as text if a double cannot hold one of them
    (only such columns are looked at beforehand).  A column that a table lacks is null there."""
    names: dict[str, str] = {}
    places: dict[str, dict[str, str]] = {}
    kinds: dict[str, T.DataType] = {}
    for table, df in tables.items():
        for field in df.schema:
            key = " ".join(field.name.split()).lower()
            names.setdefault(key, field.name)
            places.setdefault(key, {})[table] = field.name
    for key, found in places.items():
        kinds[key] = T.NullType()
        for table, column in found.items():
            kinds[key] = common_type(kinds[key], tables[table].schema[column].dataType)
    for table, df in tables.items():
        long = {found[table]: key for key, found in places.items()
                if isinstance(kinds[key], T.DoubleType) and table in found and isinstance(df.schema[found[table]].dataType, T.LongType)}
        for column in _inexact(df, list(long)):
            kinds[long[column]] = T.StringType()

    def aligned(table: str, df: DataFrame) -> DataFrame:
        columns = [F.lit(table).alias(source)]
        for key, name in names.items():
            column = places[key].get(table)
            value = F.lit(None) if column is None else _widened(F.col(f"`{column}`"), df.schema[column].dataType, kinds[key])
            columns.append(value.cast(kinds[key]).alias(name))
        return df.select(*columns)

    parts = [aligned(table, df) for table, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
