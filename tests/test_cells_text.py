"""Numbers as plain text."""

from __future__ import annotations

import re
from decimal import Decimal

from sheetwise.functions import cells


def test_numbers_keep_all_their_digits(spark):
    values = [0.5, 12.25, 3.0, -7.0, 1.5e-19, -1.25e-7, 0.00012345678901234567, 1e-5, 1e19, 1.2345e300, 123456789.125, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "n double")
    got = [r.t for r in df.select(cells.number_text("n").alias("t")).collect()]
    assert got == [format(Decimal(repr(v)), "f").removesuffix(".0") for v in values]


def test_code_for_cell_text_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which is several times slower."""
    cells_like = spark.range(9).selectExpr("rand() AS n", "string(id) AS s", "id AS i", "'float' AS kind")
    cells_like.select(cells.normal_form()).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
