"""Read and write JSON archives of vacancy batches.

Legacy archives are single documents, ``{"vacancy": [[record, ...], ...]}``, with one inner list
per batch. New archives are directories of JSON Lines files, so tasks can write a batch in parallel
and appends never modify existing files. Both formats are read into the same schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    unix_date,
)

from pagemill.functions.binding import prevent_inlining
from pagemill.functions.dates import to_utc_date
from pagemill.functions.payloads import parse_json_element, parse_json_object
from pagemill.operators import running
from pagemill.operators.running import with_running_columns
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.files import read_text_files
from pagemill.sources.inputs import read_input
from pagemill.sources.json_batches import read_batches
from pagemill.sources.schemas import VACANCY_SCHEMA, VACANCY_COLUMNS
from pagemill.sources.tables import Table
from pagemill.sources.warehouse import TABLES, Warehouse


def parse_batches(documents: DataFrame) -> DataFrame:
    """Replace each document's ``body`` with its parsed ``batches``, or null if parsing fails."""
    batches = parse_json_object(col("body"), "vacancy ARRAY<STRING>")["vacancy"]
    return documents.withColumn("batches", prevent_inlining(batches)).drop("body")


def explode_archived_records(chunks: DataFrame) -> DataFrame:
    """Explode each ``batch`` JSON array into one row per record, numbered from ``first_pos``."""
    records = posexplode(parse_json_element(col("batch"), "ARRAY<STRING>")).alias(
        "pos", "record"
    )
    return (
        chunks.select("file_name", "batch_no", "first_pos", records)
        .withColumn("record", parse_json_element(col("record"), VACANCY_SCHEMA))
        .selectExpr(
            "file_name",
            "int(batch_no) batch_no",
            "int(first_pos + pos) pos",
            "record.*",
        )
    )


def vacancy_archive_read(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    whole_file_bytes: int = 16 << 20,
    warehouse: str | None = None,
) -> DataFrame:
    """Read JSON archives of vacancy batches into typed rows. Empty batches count in ``batch_no``.

    Reads archives of either format from ``folder`` if given, otherwise the ``vacancy_archives``
    input. Files larger than ``whole_file_bytes`` are parsed in chunks, so there is no size limit.
    A file with any corruption produces no rows and is quarantined by name.
    """
    if folder is None:
        files = read_input(spark, data_dir, "vacancy_archives").withColumn(
            "is_large", lit(False)
        )
    else:
        files = read_text_files(spark, folder, ".json", whole_file_bytes)
    documents, large_file_count = materialize_and_measure(
        parse_batches(files), count_if("is_large")
    )
    corrupt_files = documents.where("batches IS NULL AND NOT is_large").select(
        "file_name"
    )
    batches = posexplode("batches").alias("batch_no", "batch")
    chunks = documents.select("file_name", batches, lit(0).alias("first_pos"))
    if large_file_count:
        large_file_chunks, corrupt_large_files = read_batches(
            documents.where("is_large"), folder, "vacancy"
        )
        chunks = chunks.unionByName(large_file_chunks)
        corrupt_files = corrupt_files.union(corrupt_large_files)
    Warehouse(spark, warehouse)["rejected_files/archives"].upsert(
        corrupt_files.withColumn("reason", lit("not_an_archive")), keys_are_unique=True
    )
    records = explode_archived_records(chunks)
    if folder is None:
        return records
    jsonl_records = TABLES["vacancy_archive"](spark, folder).read()
    folder_name = lit(folder.rstrip("/").rpartition("/")[2])
    return records.unionByName(
        jsonl_records.withColumn("file_name", folder_name).drop("record_id")
    )


def append_batches(
    archive: Table, records: DataFrame, batch: Column | None = None
) -> None:
    """Atomically append ``records``, ordered by ``record_id``, after the existing batches.

    The records form a single batch unless ``batch`` gives each one a zero-based batch index.
    """
    last_batch_no = (
        archive.read().agg(F.max("batch_no")).first()[0] if archive.exists() else None
    )
    next_batch_no = lit(0 if last_batch_no is None else last_batch_no + 1)
    batched = records.withColumn(
        "batch_no",
        next_batch_no if batch is None else next_batch_no + batch.cast("int"),
    )
    archive.append(
        with_running_columns(
            batched, ["batch_no"], ["record_id"], pos=running.row_index()
        )
    )


def vacancy_archive_append(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append the collection's unarchived rows to the JSON archive, one batch per UTC day.

    The latest day is appended separately, so a failure there does not lose the completed days.
    Returns the full archive, read back after the write.
    """
    archive = Warehouse(spark, warehouse)["vacancy_archive"]
    unarchived = read_input(spark, data_dir, "stored_vacancies")
    if archive.exists():
        unarchived = materialize(unarchived.join(archive.read(), "record_id", "anti"))
    day = unix_date(to_utc_date(col("stored_at")))
    # Safe to collect to the driver: one integer per calendar day, regardless of row count.
    days = sorted(unarchived.agg(collect_set(day)).first()[0])
    for day_group in filter(None, (days[:-1], days[-1:])):
        records = unarchived.where(day.between(day_group[0], day_group[-1]))
        append_batches(archive, records, array_position(lit(day_group), day) - 1)
    return archive.read().select("batch_no", "pos", *VACANCY_COLUMNS)
