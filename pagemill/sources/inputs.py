"""Readers for the input tables in a data folder."""

from collections.abc import Iterable
from datetime import datetime
from operator import ge, le, lt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.functions.dates import in_utc
from pagemill.sources.folders import Folder
from pagemill.sources.schemas import INPUT_SCHEMAS
from pagemill.sources.warehouse import TABLES, Warehouse


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema.

    ``data_dir`` can also be a warehouse, which lets reports read the output of the import and
    crawl jobs.
    """
    return _read_parquet_input(spark, data_dir, name).select(
        *StructType.fromDDL(INPUT_SCHEMAS[name]).names
    )


def read_period(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None,
    until: datetime | None = None,
) -> DataFrame:
    """Read the responses fetched in ``[since, until)``. Naive datetimes are treated as UTC.

    The filters are pushed down to the scan. In a warehouse, they also prune ``day`` partitions.
    """
    df = _read_parquet_input(spark, data_dir, "responses")
    for bound, time_op, day_op in ((since, ge, ge), (until, lt, le)):
        if bound:
            utc_bound = in_utc(bound)
            df = df.where(time_op(df["fetched_at"], utc_bound))
            if "day" in df.columns:
                df = df.where(day_op(df["day"], utc_bound.date()))
    return df.select(*StructType.fromDDL(INPUT_SCHEMAS["responses"]).names)


def is_in_warehouse(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input is stored as a warehouse table rather than plain Parquet files."""
    folder = Folder(spark, data_dir)
    return name in TABLES and not folder.has(f"{name}.parquet") and folder.has(name)


def _read_parquet_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if is_in_warehouse(spark, data_dir, name):
        return Warehouse(spark, data_dir)[name].read()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_input_or_values(
    spark: SparkSession, data_dir: str, name: str, **columns: Iterable | None
) -> DataFrame:
    """Build ``columns`` from the given values, or read them from input ``name`` if all are None."""
    if all(values is None for values in columns.values()):
        return read_input(spark, data_dir, name).select(*columns)
    return create_input_from_values(spark, name, **columns)


def create_input_from_values(
    spark: SparkSession, name: str, **columns: Iterable
) -> DataFrame:
    """Create a DataFrame from lists of values, using the column types of input table ``name``."""
    if any(isinstance(values, str) for values in columns.values()):
        raise TypeError("Give a list of values, not a single string.")
    input_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    schema = StructType([input_schema[column] for column in columns])
    data = {column: list(values) for column, values in columns.items()}
    return spark.createDataFrame(pa.table(data, schema=to_arrow_schema(schema)), schema)
