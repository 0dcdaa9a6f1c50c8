"""sheetwise: Spark jobs that turn messy spreadsheet corpora into clean tables and reports.

The library is a set of ``DataFrame -> DataFrame`` functions plus a few jobs that read a
folder of Parquet tables.  Workbooks are handled as a long ``cells`` table (one row per
non-empty cell), so header detection, type inference, profiling and consolidation are plain
aggregates, windows and joins that Catalyst plans and Spark distributes.

Subpackages:

* ``functions`` - column expressions (text normalisation, cell text, id parsing).
* ``operators`` - reusable table operators (sheet reading, linking, summaries, reshaping,
  consolidation steps).
* ``sources`` - readers and writers (Parquet tables, CSV, workbook files, file discovery).
* ``plans`` - end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental ingest of arriving cells.
"""

__version__ = "0.1.0"
