"""Expressions over the long ``cells`` table.

A workbook corpus is held as one row per non-empty cell::

    path, file_ord, sheet, sheet_idx, n_sheets, row_idx, col_idx, kind, s, i, n, b

``kind`` is ``string``, ``float``, ``int``, ``bool``, ``datetime`` or ``error``; the value sits
in ``s`` (text and error text), ``i`` (int), ``n`` (float, and datetimes as a serial day
number) or ``b``.  An empty sheet has one marker row with null ``row_idx``, ``col_idx`` and
``kind``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.functions import text

CELL_COLUMNS = [
    "path", "file_ord", "sheet", "sheet_idx", "n_sheets",
    "row_idx", "col_idx", "kind", "s", "i", "n", "b",
]
VALUE_COLUMNS = ["kind", "s", "i", "n", "b"]

# Largest magnitude below which a whole double is printed through a 64-bit integer.
_WHOLE_LIMIT = 9.0e18


def number_text(n: Column | str) -> Column:
    """A double as text: whole numbers without ``.0`` or exponent, others in plain
    shortest decimal form (``0.5``, ``12.25``)."""
    n = F.col(n) if isinstance(n, str) else n
    whole = (n == F.floor(n)) & (F.abs(n) < F.lit(_WHOLE_LIMIT))
    java_text = n.cast("string")
    # Java prints very small or large doubles with an exponent, as in -1.25E-7; the same
    # digits are written out with their point moved.
    sign = F.regexp_extract(java_text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_extract(java_text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(java_text, r"E(-?[0-9]+)$", 1).try_cast("int")
    plain = F.when(
        exponent < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    ).otherwise(F.concat(
        sign, F.rpad(digits, exponent + 1, "0"),
        F.when(F.length(digits) > exponent + 1, F.concat(F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))).otherwise(F.lit("")),
    ))
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(whole, n.cast("bigint").cast("string"))
        # ``plain`` is long.  Named twice, it takes the code made for each row past 8,000 bytes,
        # which the JVM interprets instead of compiling.
        .when(java_text.contains("E"), F.coalesce(plain, java_text))
        .otherwise(java_text)
    )


def cell_text(kind: str = "kind", s: str = "s", i: str = "i", n: str = "n", b: str = "b") -> Column:
    """A cell as text: strings and errors as stored, numbers and datetime serials through
    :func:`number_text`, booleans as ``true``/``false``."""
    k = F.col(kind)
    return (
        F.when(k.isin("string", "error"), F.col(s))
        .when(k == "int", F.col(i).cast("string"))
        .when(k.isin("float", "datetime"), number_text(F.col(n)))
        .when(k == "bool", F.col(b).cast("string"))
    )


def normal_form() -> Column:
    """Text used to compare cells for single-valuedness: strings and numbers as text,
    whitespace-squished and lowercased; bool, datetime and error cells give ``""``."""
    k = F.col("kind")
    t = (
        F.when(k == "string", F.lower(text.squish(F.col("s"))))
        .when(k == "int", F.col("i").cast("string"))
        .when(k == "float", F.lower(number_text(F.col("n"))))
    )
    return F.coalesce(t, F.lit(""))


def vacuous_content() -> Column:
    """A present cell whose content is filler: numeric zero, text that trims to ``""`` or
    ``"0"``, or text containing ``#DIV/0!``.  Bool, datetime and error cells never are."""
    k = F.col("kind")
    trimmed = text.unicode_trim(F.col("s"))
    return (
        F.when(k == "float", F.col("n") == 0)
        .when(k == "int", F.col("i") == 0)
        .when(
            k == "string",
            trimmed.isin("", "0") | F.col("s").contains("#DIV/0!"),
        )
        .otherwise(F.lit(False))
    )
