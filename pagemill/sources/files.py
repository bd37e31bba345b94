"""Read and write individual files: whole documents, and images that other programs open by path."""

import os
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    lit,
    ltrim,
    octet_length,
    replace,
    split,
    substring_index,
    try_validate_utf8,
    url_decode,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from pagemill.scratch import scratch_path
from pagemill.session import shuffle_partitions
from pagemill.sources.folders import Folder

_MAX_NAME_BYTES = 255
_BATCH_BYTES = 4 << 20
_BATCH_CELLS = 16
_BUFFER_BYTES = 1 << 20
_CONTENT_REF_COLUMNS = ["content_file", "content_row"]


def read_text_files(
    spark: SparkSession, folder: str, suffix: str, max_bytes: int
) -> DataFrame:
    """Read ``file_name`` and UTF-8 ``body`` for files ending in ``suffix`` directly in ``folder``.

    Files larger than ``max_bytes`` are not opened; they have ``is_large`` set and a null body.
    """
    source_folder = Folder(spark, folder)
    if source_folder.exists() and not source_folder.has_match(f"*{suffix}"):
        return spark.createDataFrame(
            [], "file_name STRING, body STRING, is_large BOOLEAN"
        )
    files_df = spark.read.format("binaryFile").load(f"{folder}/*{suffix}")
    file_name = substring_index("path", "/", -1).alias("file_name")
    is_large = col("length") > max_bytes
    text = ltrim(try_validate_utf8(col("content").cast("string")), lit("\ufeff"))
    empty_files_df = _list_file_names(files_df).join(
        files_df.select(file_name), "file_name", "anti"
    )
    return (
        files_df.where(~is_large)
        .select(file_name, text.alias("body"), is_large.alias("is_large"))
        .union(files_df.where(is_large).select(file_name, lit(None), is_large))
        .union(empty_files_df.select("file_name", lit(""), lit(False)))
    )


def _list_file_names(files_df: DataFrame) -> DataFrame:
    """Return the names of a scan's input files, including the empty files that the scan skips.

    The listing stays in the JVM and is never transferred to Python.
    """
    spark = files_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    encoded_name = replace(substring_index("value", "/", -1), lit("+"), lit("%2B"))
    return listing_df.select(url_decode(encoded_name).alias("file_name"))


def is_safe_path(path: Column) -> Column:
    """Return whether ``path`` is a valid relative file path that stays inside its root."""
    has_long_segment = exists(
        split(path, "/"), lambda segment: octet_length(segment) > _MAX_NAME_BYTES
    )
    return coalesce(
        ~path.rlike(r"^/|[\\\x00]|(^|/)(\.\.?/|\.{0,2}\z)") & ~has_long_segment,
        lit(False),
    )


def export_files(
    files_df: DataFrame, root: str, *, cells_under: str | None = None
) -> DataFrame:
    """Write each row's ``content`` to ``<root>/<path>`` and return the rejected rows.

    Writes are lazy and run when the result is evaluated. They are also idempotent: files with
    identical content are skipped and others are overwritten, so a task retry or rerun completes
    a partial export. Paths come from untrusted web pages, so unsafe ones are rejected. Rejected
    rows have a ``reason`` column in place of their content.

    With ``cells_under``, rows reference content in Parquet files under that directory, as in
    :func:`fetch_contents`. A single Python worker then reads and writes each file, which avoids
    passing batches between two workers through the JVM.
    """
    filesystem, base_path = resolve_filesystem(files_df.sparkSession, root)
    source_columns, load_content = ["content"], lambda content: content
    if cells_under:
        files_df = _sort_by_content_ref(files_df, "path")
        source_columns, load_content = (
            _CONTENT_REF_COLUMNS,
            _ParquetContentReader(
                *resolve_filesystem(files_df.sparkSession, cells_under)
            ).content,
        )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, safe_flags = batch["path"].to_pylist(), batch["safe"].to_pylist()
            source_rows = (
                [value.as_py() for value in row]
                for row in zip(*batch.select(source_columns).columns)
            )
            reasons = [
                (
                    _write_file(filesystem, base_path, path, load_content(*load_args))
                    if is_safe
                    else "unsafe_path"
                )
                for path, is_safe, load_args in zip(paths, safe_flags, source_rows)
            ]
            output_batch = batch.drop_columns(["safe", *source_columns])
            yield output_batch.append_column("reason", pa.array(reasons, "string"))

    checked_df = files_df.withColumn("safe", is_safe_path(col("path")))
    output_schema = (
        files_df.drop(*source_columns)
        .withColumn("reason", lit(None).cast("string"))
        .schema
    )
    return checked_df.mapInArrow(write_batches, output_schema).where(
        "reason IS NOT NULL"
    )


def import_files(manifest_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the bytes at ``<root>/<path>``, or null for missing files.

    Each task opens the files in its own manifest rows. The directory is never listed and content
    is never shuffled, so the number of files is not limited by a single machine.
    """
    filesystem, base_path = resolve_filesystem(manifest_df.sparkSession, root)
    # A small manifest can reference a large volume of data, so repartition to parallelize reads.
    num_partitions = shuffle_partitions(manifest_df.sparkSession)
    path = col("path")
    checked_df = manifest_df.repartition(num_partitions).withColumn(
        "_safe_path", when(is_safe_path(path), path)
    )
    return _with_content(
        checked_df,
        ["_safe_path"],
        lambda safe_path: safe_path and _read_file(filesystem, base_path, safe_path),
    )


def fetch_contents(df: DataFrame, root: str, *, spread_by: str) -> DataFrame:
    """Replace ``content_file`` and ``content_row`` with the Parquet ``content`` they reference.

    Files are resolved under ``root``. Rows are sorted by reference, so a task reads each row group
    once and content is never shuffled. ``spread_by`` is an extra partitioning column that reduces
    skew when many rows reference the same content.
    """
    reader = _ParquetContentReader(*resolve_filesystem(df.sparkSession, root))
    return _with_content(
        _sort_by_content_ref(df, spread_by), _CONTENT_REF_COLUMNS, reader.content
    )


def _sort_by_content_ref(df: DataFrame, spread_by: str) -> DataFrame:
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(
        num_partitions, *_CONTENT_REF_COLUMNS, spread_by
    ).sortWithinPartitions(*_CONTENT_REF_COLUMNS)


class _ParquetContentReader:
    """Streams the ``content`` column of Parquet files, keeping one small batch in memory."""

    def __init__(self, filesystem: fs.FileSystem, base_path: str):
        self._store, self._base = filesystem, base_path
        self._name = None
        self._first_row = 0
        self._group_end = 0
        self._cells, self._later = (), None

    def content(self, file_name: str, row_index: int) -> bytes:
        if (
            file_name != self._name
            or not self._first_row <= row_index < self._group_end
        ):
            self._name, self._later = file_name, self._group_with(file_name, row_index)
            self._cells = next(self._later)
        while row_index >= (batch_end := self._first_row + len(self._cells)):
            self._first_row, self._cells = batch_end, next(self._later)
        return self._cells[row_index - self._first_row].as_py()

    def _group_with(self, file_name: str, row_index: int) -> Iterator[pa.Array]:
        options = {
            "filesystem": self._store,
            "buffer_size": _BUFFER_BYTES,
            "pre_buffer": False,
        }
        with pq.ParquetFile(f"{self._base}/{file_name}", **options) as file:
            row_groups = map(file.metadata.row_group, range(file.num_row_groups))
            row_offsets = [0, *accumulate(group.num_rows for group in row_groups)]
            group_index = bisect_right(row_offsets, row_index) - 1
            self._first_row, self._group_end = row_offsets[
                group_index : group_index + 2
            ]
            for batch in file.iter_batches(
                _BATCH_CELLS, [group_index], ["content"], use_threads=False
            ):
                yield batch["content"]


def _with_content(
    df: DataFrame, ref_columns: Sequence[str], load_content: Callable[..., bytes]
) -> DataFrame:
    """Replace ``ref_columns`` with ``content`` from ``load_content``, in size-bounded batches."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, load_args in enumerate(
                zip(*batch.select(ref_columns).to_pydict().values()), start=1
            ):
                contents.append(load_content(*load_args))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    output_batch = batch.drop_columns(ref_columns)[
                        end - len(contents) : end
                    ]
                    yield output_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    content_field = StructField("content", BinaryType())
    return df.mapInArrow(
        read_batches, StructType([*df.drop(*ref_columns).schema, content_field])
    )


def resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and base path that Python workers use to access ``root``."""
    return fs.FileSystem.from_uri(resolve_shared_uri(spark, root))


def resolve_shared_uri(spark: SparkSession, root: str) -> str:
    """Resolve ``root`` to a URI for PyArrow, using Spark's default filesystem if it has no scheme."""
    uri = Folder(spark, root).uri()
    on_cluster = not spark.sparkContext.master.startswith("local")
    # On a cluster, a local checkpoint path implies a mount shared by all nodes.
    if on_cluster and uri.startswith("file:") and not _has_shared_mount(spark):
        raise ValueError(
            f"{root} is on one machine's disk, which the executors do not share."
        )
    return uri.replace("s3a://", "s3://", 1)


def _has_shared_mount(spark: SparkSession) -> bool:
    return Folder(spark, scratch_path(spark)).uri().startswith("file:")


def _escapes_root(filesystem: fs.FileSystem, base_path: str, path: str) -> bool:
    """Return whether ``path`` is outside ``base_path`` after resolving symbolic links."""
    if filesystem.type_name != "local":
        return False
    return not os.path.realpath(f"{base_path}/{path}").startswith(
        os.path.join(os.path.realpath(base_path), "")
    )


def _read_file(filesystem: fs.FileSystem, base_path: str, path: str) -> bytes | None:
    full_path = f"{base_path}/{path}"
    if (
        _escapes_root(filesystem, base_path, path)
        or not filesystem.get_file_info(full_path).is_file
    ):
        return None
    with filesystem.open_input_file(full_path) as source:
        return source.read()


def _write_file(
    filesystem: fs.FileSystem, base_path: str, path: str, content: bytes
) -> str | None:
    """Write one file and return its rejection reason, if any. Other errors fail the task."""
    *folders, file_name = filter(None, path.split("/"))
    folder = "/".join([base_path, *folders])
    path = "/".join([*folders, file_name])
    if _escapes_root(filesystem, base_path, path):
        return "unsafe_path"
    if _read_file(filesystem, base_path, path) == content:
        return None
    try:
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{base_path}/{path}", compression=None
        ) as sink:
            sink.write(content)
    except OSError:
        parent_info, target_info = filesystem.get_file_info(
            [folder, f"{base_path}/{path}"]
        )
        if parent_info.is_file or target_info.type == fs.FileType.Directory:
            return "name_taken"
        raise
    return None
