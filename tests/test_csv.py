"""CSV files keep nulls, empty texts, commas and line breaks apart."""

from __future__ import annotations

import glob
import os
import tempfile

from sheetwise.sources import csv as csv_io


def test_round_trip_of_odd_texts(spark):
    rows = [("a,b", 1), ("", 2), (None, None), ("two\nlines", 3), ("say \"x\"", 4), (" padded ", None), ("back\\slash", 5)]
    df = spark.createDataFrame(rows, "name string, id long")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_io.write_csv(df.coalesce(1), out, replace_dquote=False)
    (part,) = glob.glob(out + "/part-*")
    with open(part, encoding="utf-8") as f:
        text = f.read()
    assert text.startswith('"name","id"\n"a,b","1"\n"","2"\n,\n')
    back = csv_io.read_csv(spark, out)
    assert back.dtypes == [("name", "string"), ("id", "bigint")]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_many_parts_and_an_empty_table_have_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    csv_io.write_csv(spark.range(100).repartition(4), folder + "/many")
    assert sorted(r.id for r in csv_io.read_csv(spark, folder + "/many").collect()) == list(range(100))
    csv_io.write_csv(spark.range(0), folder + "/none")
    assert csv_io.read_csv(spark, folder + "/none").columns == ["id"]
