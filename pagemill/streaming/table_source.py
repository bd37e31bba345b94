"""A streaming data source whose offsets are the committed writes of a result table.

Spark's file source would pick up files from in-progress or failed writes, and would treat
compacted files as new rows. This source uses the table's commit markers instead. It discovers new
writes with a single listing of the table's root directory and keeps no log of processed files.
"""

import json
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.sources.files import resolve_shared_uri
from pagemill.sources.parts import Part, active_parts, parse_parts
from pagemill.sources.tables import Table

_SMALLEST_TASK_BYTES = 256 << 10
_LARGEST_TASK_BYTES = 128 << 20
_BATCH_ROWS = 1024


def read_table_stream(
    table: Table, schema_ddl: str, **partition_filters: Sequence[str]
) -> DataFrame:
    """Stream the existing rows of a Parquet table, followed by each subsequent append.

    ``schema_ddl`` declares the stored columns to read. ``partition_filters`` maps partition columns
    to the values to read. Each micro-batch includes all writes committed since the previous one.
    The directories of those writes must be retained until they are read, even after a compaction.
    """
    spark = table.spark
    spark.dataSource.register(_CommittedWritesDataSource)
    reader = spark.readStream.format(_CommittedWritesDataSource.name()).schema(
        schema_ddl
    )
    num_tasks = spark.sparkContext.defaultParallelism
    return reader.load(
        table=resolve_shared_uri(spark, table.path),
        wanted=json.dumps(partition_filters),
        tasks=num_tasks,
    )


class _CommittedWritesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "pagemill_table"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _CommittedWritesStreamReader(self.options, to_arrow_schema(schema))


class _CommittedWritesStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self._store, self._folder = fs.FileSystem.from_uri(options["table"])
        self._wanted = json.loads(options["wanted"])
        self._tasks = int(options["tasks"])
        self._schema = schema

    def initialOffset(self) -> dict:
        return {"write": 0}

    def latestOffset(self) -> dict:
        return {
            "write": max(
                (part.number for part in active_parts(self._parts())), default=0
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        committed_parts = [
            part
            for part in self._parts()
            if part.is_finished and part.number <= end["write"]
        ]
        appended_parts = [
            part
            for part in committed_parts
            if part.number > start["write"] and not part.is_whole
        ]
        parts_to_read = (
            appended_parts if start["write"] else active_parts(committed_parts)
        )
        files = [file for part in parts_to_read for file in self._files_of(part)]
        target_bytes = sum(file.size for file in files) // self._tasks
        target_bytes = min(max(target_bytes, _SMALLEST_TASK_BYTES), _LARGEST_TASK_BYTES)
        file_groups, group_bytes = [[]], 0
        for file in files:
            if group_bytes >= target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return list(map(InputPartition, file_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            partition_values = self._partition_values(path)
            data_columns = [
                name for name in self._schema.names if name not in partition_values
            ]
            options = {"filesystem": self._store, "coerce_int96_timestamp_unit": "us"}
            with pq.ParquetFile(path, **options) as file:
                for batch in file.iter_batches(
                    _BATCH_ROWS, columns=data_columns, use_threads=False
                ):
                    for name, value in partition_values.items():
                        batch = batch.append_column(
                            name, pa.array([value] * len(batch), "string")
                        )
                    yield batch.select(self._schema.names).cast(self._schema)

    def _parts(self) -> list[Part]:
        entries = self._store.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        )
        return parse_parts(entry.base_name for entry in entries)

    def _files_of(self, part: Part) -> Iterator[fs.FileInfo]:
        selector = fs.FileSelector(f"{self._folder}/{part.name}", recursive=True)
        for file in sorted(
            self._store.get_file_info(selector), key=lambda file: file.path
        ):
            partition_values = self._partition_values(file.path)
            matches_filters = all(
                partition_values.get(name) in self._wanted[name]
                for name in self._wanted
            )
            if file.extension == "parquet" and matches_filters:
                yield file

    def _partition_values(self, path: str) -> dict[str, str | None]:
        _, *partition_dirs, _ = path.removeprefix(f"{self._folder}/").split("/")
        pairs = (map(unquote, dir_name.partition("=")) for dir_name in partition_dirs)
        return {
            name: None if v == "__HIVE_DEFAULT_PARTITION__" else v
            for name, _, v in pairs
        }
