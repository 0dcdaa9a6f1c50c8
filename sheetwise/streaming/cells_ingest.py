"""Continuous ingest of workbook cells with a header catalog kept current.

Arriving cell files (Parquet, the ``cells`` schema) are read with Structured Streaming.
Each micro-batch is

1. appended to the corpus table under a folder named after its batch id, written in
   overwrite mode: a batch replayed after a failure rewrites the same folder, so every row
   lands exactly once;
2. folded into the header catalog, whose new version is named after the batch id.

A sheet's header row only ever moves up: it is the first row with a cell in column 0.  So cells
below the first such row seen so far never count again, and each version keeps the few others.
A header row that arrives late, or in pieces over several batches, is then whole without reading
the corpus again, and a batch costs as much as its own cells.

Progress lives in the stream's checkpoint folder, so a restarted query resumes with the
first batch it had not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import cells as cellf
from sheetwise.operators import sheets
from sheetwise.session import saved_side
from sheetwise.sources.workbooks import CELLS_SCHEMA

#: What a catalog version keeps of a cell that is, or may become, part of a header.
CANDIDATE_COLUMNS = [*sheets.CELL_KEY, "sheet", "header"]


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the catalog versions written so far (folder names ``v=<id>``)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def current_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The latest complete version of the header catalog (empty before the first batch)."""
    versions = _list_versions(spark, catalog_dir)
    if not versions:
        return sheets.header_catalog(spark.createDataFrame([], CELLS_SCHEMA))
    return spark.read.parquet(f"{catalog_dir}/v={versions[-1]}").filter(F.col("row_idx") == F.col("header_row")).select(
        "path", "sheet_idx", "sheet", "header_row", "col_idx", "header")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, corpus_dir: str, catalog_dir: str) -> None:
    """Append one micro-batch to the corpus and write the next catalog version, from the last
    version and the batch alone.

    A version holds all cells down to their sheet's header row (``header_row``); of a sheet
    without one so far, all cells."""
    batch.write.mode("overwrite").parquet(f"{corpus_dir}/batch={batch_id}")
    arrived = spark.read.schema(CELLS_SCHEMA).parquet(f"{corpus_dir}/batch={batch_id}")
    candidates = sheets.non_marker(arrived).withColumn("header", cellf.cell_text()).select(*CANDIDATE_COLUMNS)
    previous = [v for v in _list_versions(spark, catalog_dir) if v < batch_id]
    if previous:
        candidates = candidates.unionByName(spark.read.parquet(f"{catalog_dir}/v={previous[-1]}").select(*CANDIDATE_COLUMNS))
    first = saved_side(sheets.header_rows(candidates), "header-rows")
    candidates.join(first, sheets.SHEET_KEY, "left").filter(
        F.col("header_row").isNull() | (F.col("row_idx") <= F.col("header_row"))
    ).write.mode("overwrite").parquet(f"{catalog_dir}/v={batch_id}")


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    corpus_dir: str,
    catalog_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the ingest query; returns the ``StreamingQuery``.

    A batch takes up to ``files_per_batch`` files, which its tasks share.  ``available_now`` processes what has arrived and stops (scheduled runs); otherwise the
    query keeps polling the landing folder."""
    stream = (
        spark.readStream.schema(CELLS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, corpus_dir, catalog_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
