"""Read the capture files written by the fetcher and validate their schema."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    from_json,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    md5,
    raise_error,
    size,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructType

from pagemill.operators.unions import union_by_name
from pagemill.scratch import materialize_and_measure
from pagemill.sources.schemas import INPUT_SCHEMAS

_REQUIRED_COLUMNS = ("seq", "url", "kind", "fetched_at")
_JSON_GLOB = "*.{json,jsonl,json.gz,jsonl.gz}"
# Sentinel defaults, by type, that Spark returns when a Parquet file lacks a nullable column.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483647",
    "string": "'(no such column 7f3c91d2)'",
}


class CaptureSchemaError(ValueError):
    """Raised when capture files do not match the response log schema."""


class CaptureFiles:
    """A snapshot of the capture files matching the given file paths, directories or globs.

    Files ending in ``.json`` or ``.jsonl``, optionally gzipped, are read as JSON Lines with
    Base64-encoded ``content``. If a path contains such files, only its ``.parquet`` files are read
    as Parquet; otherwise all of its files are. ``file_id`` is a hash of the path, size and
    modification time, so a rewritten file is treated as a new one.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._spark, self._listings = spark, {}
        for path in dict.fromkeys(paths):
            if self._list(path, _JSON_GLOB):
                self._list(path, "*.parquet")
            else:
                self._list(path, "*")

    def listing(self) -> DataFrame:
        """Return each file's ``file_id``, ``file_path`` and ``modified_at`` without opening it."""
        if not self._listings:
            schema = "file_id STRING, file_path STRING, modified_at TIMESTAMP"
            return self._spark.createDataFrame([], schema)
        modified_at = col("_metadata.file_modification_time").alias("modified_at")
        return union_by_name(
            files_df.select(_file_id(), "_metadata.file_path", modified_at)
            for files_df in self._listings.values()
        )

    def oldest_missing_from(
        self, ledger_df: DataFrame, limit: int, after: Row | None = None
    ) -> list[Row]:
        """Return up to ``limit`` files that are not in ``ledger_df``, oldest first.

        Each row has ``file_id``, ``file_path`` and the modification time as ``micros``. To
        paginate, pass a previously returned row as ``after``.
        """
        modified_micros = unix_micros("modified_at").alias("micros")
        files_df = self.listing().select("file_id", "file_path", modified_micros)
        if after:
            is_later = col("micros") > after.micros
            is_tied = col("micros") == after.micros
            files_df = files_df.where(
                is_later | (is_tied & (col("file_path") > after.file_path))
            )
        return (
            files_df.join(ledger_df, "file_id", "anti")
            .orderBy("micros", "file_path")
            .take(limit)
        )

    @contextmanager
    def open(
        self, files: Sequence[Row], *metrics: Column
    ) -> Iterator[tuple[DataFrame, list]]:
        """Yield the responses in ``files``, with their ``file_id``, and the values of ``metrics``.

        ``metrics`` are aggregates over the required columns, computed in the same pass as the null
        check. The file filter is pushed down to the file listing, so Spark reads no rows from other
        files and no footers from older or newer ones.

        Spark would read a missing or misspelt column as nulls, so this raises
        :class:`CaptureSchemaError` instead: immediately or, if only some files lack the column,
        when the ``with`` block reads it. JSON is parsed once into a scratch table so that later
        reads benefit from column pruning.
        """
        file_ids, mtimes = zip(
            *((file.file_id, file.micros // 1_000_000) for file in files)
        )
        file_filter = _file_id().isin(*file_ids)
        mtime_options = _modified_time_options(min(mtimes), max(mtimes))
        responses_df = union_by_name(
            (
                self._read_json_lines(path, file_filter)
                if pattern == _JSON_GLOB
                else self._read_parquet(
                    path, file_filter, pathGlobFilter=pattern, **mtime_options
                )
            )
            for path, pattern in self._listings
        )
        has_null = expr(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS))
        incomplete_count, *metric_values = responses_df.agg(
            count_if(has_null), *metrics
        ).first()
        if incomplete_count:
            raise CaptureSchemaError(
                f"Every response needs {', '.join(_REQUIRED_COLUMNS)}."
            )
        try:
            yield responses_df, metric_values
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise CaptureSchemaError(
                error.getMessageParameters()["errorMessage"]
            ) from error

    def _list(self, path: str, pattern: str) -> bool:
        files_df = self._spark.read.load(path, "binaryFile", pathGlobFilter=pattern)
        if has_files := _has_files(files_df):
            self._listings[path, pattern] = files_df
        return has_files

    def _read_parquet(
        self, path: str, file_filter: Column, **options: str
    ) -> DataFrame:
        read_schema, columns = StructType(), []
        for field in StructType.fromDDL(INPUT_SCHEMAS["responses"]):
            # The reader does not support binary defaults. Reading as a string preserves the bytes.
            read_type = (
                StringType() if field.dataType == BinaryType() else field.dataType
            )
            column, metadata = col(field.name), {}
            if field.name not in _REQUIRED_COLUMNS:
                sentinel = metadata["EXISTS_DEFAULT"] = _MISSING_COLUMN_SENTINELS[
                    read_type.simpleString()
                ]
                error_message = concat(
                    "_metadata.file_path", lit(f" lacks the column {field.name}.")
                )
                column = when(
                    column == expr(sentinel), raise_error(error_message)
                ).otherwise(column)
            read_schema.add(field.name, read_type, metadata=metadata)
            columns.append(column.cast(field.dataType).alias(field.name))
        raw_df = self._spark.read.options(**options).schema(read_schema).parquet(path)
        if _has_files(raw_df):
            inferred_df = self._spark.read.options(**options).parquet(
                path, mergeSchema=True
            )
            _validate_columns(path, set(raw_df.select(*columns).dtypes), inferred_df)
        return raw_df.where(file_filter).select(*columns, _file_id())

    def _read_json_lines(self, path: str, file_filter: Column) -> DataFrame:
        schema = StructType.fromDDL(INPUT_SCHEMAS["responses"])
        line = col("value")
        parsed = from_json(
            line,
            f"{INPUT_SCHEMAS['responses']}, misfit STRING",
            {"columnNameOfCorruptRecord": "misfit"},
        )
        unknown_keys = array_except(json_object_keys(line), lit(schema.names))
        lines_df = self._spark.read.text(path, pathGlobFilter=_JSON_GLOB).where(
            file_filter
        )
        parsed_df = lines_df.where(trim(line) != "").select(
            "_metadata.file_path", _file_id(), line, inline(array(parsed))
        )
        path_if_invalid = when(
            isnotnull("misfit") | (size(unknown_keys) > 0), col("file_path")
        )
        responses_df, first_invalid_path = materialize_and_measure(
            parsed_df.select(*schema.names, "file_id", path_if_invalid.alias("misfit")),
            F.min("misfit"),
        )
        if first_invalid_path:
            raise CaptureSchemaError(
                f"{first_invalid_path} has a line with other columns or types."
            )
        return responses_df.drop("misfit")


def _has_files(df: DataFrame) -> bool:
    return len(df._jdf.inputFiles()) > 0


def _modified_time_options(min_mtime: int, max_mtime: int) -> dict[str, str]:
    """Return reader options that select files modified in an inclusive range of Unix seconds."""
    after, before = (
        datetime(1970, 1, 1) + timedelta(seconds=s)
        for s in (min_mtime - 1, max_mtime + 1)
    )
    bounds = {"modifiedAfter": after.isoformat(), "modifiedBefore": before.isoformat()}
    return {**bounds, "timeZone": "UTC"}


def _validate_columns(
    path: str, expected: set[tuple[str, str]], actual_df: DataFrame
) -> None:
    # Timestamps written without a time zone are in UTC and are read as such.
    actual = {(name, dtype.removesuffix("_ntz")) for name, dtype in actual_df.dtypes}
    if expected != actual:
        raise CaptureSchemaError(
            f"{path} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}."
        )


def _file_id() -> Column:
    modified_micros = unix_micros("_metadata.file_modification_time")
    file_key = concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_micros
    )
    return md5(file_key).alias("file_id")
