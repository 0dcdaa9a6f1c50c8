"""Workbooks as a Spark data source that decodes only what a query asks for.

After :func:`register`, ``spark.read.format("workbooks").load(folder)`` gives the long cells
table of all workbooks below the folder.  Filters on ``path``, ``sheet`` and ``sheet_idx``
reach the source: other files are not opened, and other sheets are not decoded."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from sheetwise.sources.files import open_folder
from sheetwise.sources.workbooks import CELLS_SCHEMA, LOCK_PREFIX, decoded_cells

#: Bytes of workbooks that one task decodes, but for a larger single file.
BYTES_IN_TASK = 32 << 20
#: Columns that are known before a sheet is decoded.
KNOWN_COLUMNS = ("path", "sheet", "sheet_idx")

_COMPARISONS = {
    ds.EqualTo: operator.eq, ds.EqualNullSafe: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt, ds.LessThanOrEqual: operator.le, ds.StringStartsWith: str.startswith, ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains, ds.In: lambda value, wanted: value in wanted,
}


def condition(wanted: ds.Filter) -> tuple[str, Callable] | None:
    """The column and test that a filter stands for, if the source can apply it.  The known
    columns are never null."""
    if isinstance(wanted, ds.Not):
        inner = condition(wanted.child)
        return inner and (inner[0], lambda value: not inner[1](value))
    if not hasattr(wanted, "attribute") or wanted.attribute[0] not in KNOWN_COLUMNS:
        return None
    column = wanted.attribute[0]
    if isinstance(wanted, ds.IsNotNull):
        return column, lambda value: True
    compare = _COMPARISONS.get(type(wanted))
    if compare is None or wanted.value is None:
        return None
    return column, lambda value: compare(value, wanted.value)


class WorkbookFiles(ds.InputPartition):
    """Files that one task decodes, as ``(path, place in the list)``."""

    def __init__(self, files: list[tuple[str, int]]):
        super().__init__(None)
        self.files = files


class WorkbookReader(ds.DataSourceReader):
    def __init__(self, folder: str, suffix: str):
        self.folder, self.suffix = folder, suffix
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for wanted in filters:
            if condition(wanted):
                self.filters.append(wanted)
            else:
                yield wanted

    def _accepts(self, **values) -> bool:
        tests = map(condition, self.filters)
        return all(test(values[column]) for column, test in tests if column in values)

    def partitions(self) -> Sequence[ds.InputPartition]:
        store, root = open_folder(self.folder)
        found = {f.path.removeprefix(root).lstrip("/"): f.size for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.type == fs.FileType.File}
        tasks, size = [[]], 0
        for place, path in enumerate(sorted(p for p in found if p.endswith(self.suffix) and not p.rpartition("/")[2].startswith(LOCK_PREFIX))):
            if self._accepts(path=path):
                if tasks[-1] and size + found[path] > BYTES_IN_TASK:
                    tasks.append([])
                    size = 0
                tasks[-1].append((path, place))
                size += found[path]
        return [WorkbookFiles(files) for files in tasks]

    def read(self, partition: WorkbookFiles) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(self.folder)
        places = dict(partition.files)

        def contents() -> Iterator[tuple[str, BinaryIO]]:
            for path in places:
                with store.open_input_file(f"{root}/{path}") as file:
                    yield path, file

        for batch in decoded_cells(contents(), lambda name, place: self._accepts(sheet=name, sheet_idx=place)):
            numbers = pa.array([places[p] for p in batch.column("path").to_pylist()], pa.int32())
            columns = dict(zip(batch.schema.names, batch.columns), file_ord=numbers)
            yield pa.RecordBatch.from_arrays([columns[c] for c in CELLS_SCHEMA.names], CELLS_SCHEMA.names)


class WorkbookSource(ds.DataSource):
    """Options: ``path``, a local folder (a shared mount on a cluster) or a URI that pyarrow
    opens, and ``suffix``, ``.xlsx`` by default."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> StructType:
        return CELLS_SCHEMA

    def reader(self, schema: StructType) -> WorkbookReader:
        return WorkbookReader(self.options["path"], self.options.get("suffix", ".xlsx"))


def register(spark: SparkSession) -> None:
    """Make the ``workbooks`` format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WorkbookSource)
