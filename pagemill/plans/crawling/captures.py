"""Ingest the fetcher's response log and report on crawl health."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    unhex,
    unix_micros,
    when,
)

from pagemill.functions.dates import to_microseconds, period_index, to_utc_date
from pagemill.functions.payloads import is_json, parse_json_element
from pagemill.functions.urls import host
from pagemill.operators import running
from pagemill.operators.captures import address, has_good_status, is_good, payload
from pagemill.operators.running import with_running_columns
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_measure, scratch_scope
from pagemill.session import shuffle_partitions
from pagemill.sources.capture_files import CaptureFiles
from pagemill.sources.inputs import read_input
from pagemill.sources.schemas import JSON_KINDS, KINDS
from pagemill.sources.warehouse import Warehouse

FILES_PER_IMPORT = 10_000
# Each import ledger row covers at most 2**_LEDGER_BITS consecutive ``seq`` values of a file.
_LEDGER_BITS = 16


def verdict() -> Column:
    """Return ``ok`` or the first validation error of a response. Malformed HTML is accepted."""
    kind, body = col("kind"), col("body")
    has_bad_envelope = ~parse_json_element(body, "rc DOUBLE")["rc"].eqNullSafe(200)
    return (
        when(~kind.isin(*KINDS), "unknown_kind")
        .when(isnull("status"), "no_status")
        .when(~has_good_status(), "bad_status")
        .when(payload().isNull(), "no_payload")
        .when(kind.isin(*JSON_KINDS) & ~is_json(body), "bad_json")
        .when((kind == "followers") & has_bad_envelope, "bad_envelope")
        .otherwise("ok")
    )


def capture_import(
    spark: SparkSession,
    data_dir: str,
    *,
    files: Sequence[str] | None = None,
    files_per_import: int = FILES_PER_IMPORT,
    warehouse: str | None = None,
) -> DataFrame:
    """Validate responses, store valid ones partitioned by kind and day, and quarantine the rest.

    Reads the given Parquet or JSON Lines files, defaulting to the response log in ``data_dir``.
    Previously imported files are skipped and responses are deduplicated by ``seq``, so the import
    is idempotent and resumable. Returns the validation verdict for each response.
    """
    source_files = CaptureFiles(spark, files or [f"{data_dir}/responses.parquet"])
    store = Warehouse(spark, warehouse)
    for _ in import_new_files(source_files, store, files_per_import):
        pass
    entries = (
        store["imported_files"].read().join(source_files.listing(), "file_id", "semi")
    )
    min_seq, max_seq = entries.agg(
        F.min(array_min("seqs")), F.max(array_max("seqs"))
    ).first()
    stored = store["captures"].read().where(col("seq").between(min_seq, max_seq))
    imported = stored.join(entries.select(explode("seqs").alias("seq")), "seq", "semi")
    return imported.select("seq", "kind", "day", "payload_bytes", "verdict")


def import_new_files(
    files: CaptureFiles, store: Warehouse, batch_size: int
) -> Iterator[int]:
    """Import files missing from the ledger, oldest first, yielding each batch's file count.

    A file and its ``seqs`` are recorded in the ledger only after all its responses are stored.
    """
    if batch_size < 1:
        raise ValueError("An import takes at least one file.")
    ledger = store["imported_files"]
    num_partitions = shuffle_partitions(store.spark)
    quantiles = percentile_approx(
        "seq", [n / num_partitions for n in range(1, num_partitions + 1)]
    )
    metrics = F.min("seq"), F.max("seq"), quantiles
    # Each batch resumes after the previous batch's last file, so the ledger need not be re-read.
    already_imported, batch, count = ledger.read(), [], batch_size
    while count == batch_size:
        batch = files.oldest_missing_from(
            already_imported, batch_size, after=batch[-1] if batch else None
        )
        if count := len(batch):
            with scratch_scope(store.spark), files.open(batch, *metrics) as (
                responses,
                stats,
            ):
                min_seq, max_seq, bounds = stats
                _store_new_responses(
                    responses.drop("file_id"), store, min_seq, max_seq, bounds or [0]
                )
                blocks = responses.groupBy("file_id", shiftright("seq", _LEDGER_BITS))
                seqs = blocks.agg(sort_array(collect_set("seq")).alias("seqs"))
                batch_files = files.listing().where(
                    col("file_id").isin([f.file_id for f in batch])
                )
                ledger.append(batch_files.join(seqs, "file_id", "left"))
            yield count


def _store_new_responses(
    responses: DataFrame,
    store: Warehouse,
    min_seq: int | None,
    max_seq: int | None,
    bounds: list[int],
) -> None:
    """Append the responses whose ``seq`` is not yet in the captures table.

    No payloads are read if every ``seq`` is already stored, e.g. for a copy of an imported file.
    The anti join that checks this is skipped if ``min_seq`` or ``max_seq`` is not stored.
    """
    table = store["captures"]
    seq = col("seq")
    boundary_seqs = list({min_seq, max_seq} - {None})

    def find_new_responses(stored: DataFrame) -> DataFrame | None:
        stored = stored.select(seq).where(seq.between(min_seq, max_seq))
        if table.exists():
            # Materialize the stored seqs once, because reading them opens every file in the table.
            stored, match_count = materialize_and_measure(
                stored, count_if(seq.isin(boundary_seqs))
            )
            may_be_duplicate = match_count >= len(boundary_seqs)
            if (
                may_be_duplicate
                and responses.select(seq).join(stored, "seq", "anti").isEmpty()
            ):
                return None
        return _with_derived_columns(
            _deduplicate_new_responses(responses, stored, bounds)
        )

    table.extend(find_new_responses)


def _deduplicate_new_responses(
    responses: DataFrame, stored: DataFrame, bounds: list[int]
) -> DataFrame:
    """Return one response per new ``seq``, range-partitioned by the upper bounds in ``bounds``.

    A single shuffle handles both deduplication and partitioning. A ``seq`` range spans few days,
    so each task writes few files.
    """
    combined = responses.unionByName(stored.select("seq"), allowMissingColumns=True)
    range_id = size(F.filter(lit(bounds), lambda bound: bound < col("seq")))
    partitioned = combined.withColumn("range", range_id).repartitionById(
        len(bounds), "range"
    )
    # Stored rows have a null URL here, so they sort first and their duplicates are dropped.
    row_num = row_number().over(
        Window.partitionBy("range", "seq").orderBy("url", "fetched_at")
    )
    return partitioned.withColumn("is_new", (row_num == 1) & isnotnull("url")).where(
        "is_new"
    )


def _with_derived_columns(responses: DataFrame) -> DataFrame:
    logged = struct("kind", to_utc_date(col("fetched_at")).alias("day"))
    derived_cols = {
        "verdict": verdict(),
        "payload_bytes": octet_length(payload()),
        "logged": logged,
    }
    is_ok = col("verdict") == "ok"
    partition_cols = {
        name: when(is_ok, col("logged")[name]) for name in ("kind", "day")
    }
    return responses.withColumns(derived_cols).withColumns(partition_cols)


def first_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's first HTTP 200 response and the number of failed attempts before it."""
    responses = read_input(spark, data_dir, "responses")
    first_seqs = (
        responses.where("status = 200")
        .groupBy("url")
        .agg(F.min("seq").alias("first_seq"))
    )
    is_first = col("seq") == col("first_seq")
    return (
        skew_join(responses, first_seqs, ["url"], "left", spread_by="seq")
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            expr("count_if(first_seq IS NULL OR seq < first_seq) AS failed_before"),
            F.min("first_seq").alias("success_seq"),
            F.min(when(is_first, col("fetched_at"))).alias("fetched_at"),
            F.min(when(is_first, address())).alias("address"),
        )
    )


def crawl_health_daily(
    spark: SparkSession, data_dir: str, *, delay: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Report fetch outcomes and crawl delay violations per host and UTC day."""
    responses = read_input(spark, data_dir, "responses").withColumns(
        {
            "host": coalesce(host(col("url")), lit("")),
            "day": to_utc_date(col("fetched_at")),
        }
    )
    status = col("status")
    outcomes = responses.groupBy("host", "day").agg(
        F.count("*").alias("attempts"),
        count_distinct("url").alias("urls"),
        count_if(is_good()).alias("good"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status == 429).alias("throttled"),
        count_if(status.between(500, 599)).alias("server_errors"),
    )
    return (
        outcomes.join(_count_polite_requests(responses, delay), ["host", "day"], "left")
        .withColumn("too_soon", expr("attempts - coalesce(polite, 0)"))
        .drop("polite")
    )


def _count_polite_requests(responses: DataFrame, delay: timedelta) -> DataFrame:
    """Count requests made at least ``delay`` after the previous one, per host and day.

    Requests are grouped into time buckets of length ``delay``. Only the first request in a bucket
    can qualify, and it only needs comparing with the previous bucket. This avoids sorting all of
    a host's requests in a single task.
    """
    buckets = responses.groupBy(
        "host", period_index(col("fetched_at"), delay).alias("slot")
    ).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    previous_buckets = buckets.selectExpr(
        "host", "slot + 1 AS slot", "last AS last_before"
    )
    gap = unix_micros("first") - unix_micros("last_before")
    return (
        buckets.join(previous_buckets, ["host", "slot"], "left")
        .where(gap.isNull() | (gap >= to_microseconds(delay)))
        .groupBy("host", to_utc_date(col("first")).alias("day"))
        .agg(F.count("*").alias("polite"))
    )


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content change rate of each revisited URL, to guide recrawl scheduling.

    Each successful capture is compared with the previous one by SHA-256 digest.
    """
    digest = unhex(sha2(payload(), 256)).alias("digest")
    successful = read_input(spark, data_dir, "responses").where(is_good())
    captures = with_running_columns(
        materialize(successful.select("url", "kind", "fetched_at", "seq", digest)),
        ["url", "kind"],
        ["fetched_at", "seq"],
        digest_before=running.lag_value("digest"),
    )
    has_changed = col("digest") != col("digest_before")
    return (
        captures.groupBy("url", "kind")
        .agg(
            F.count("*").alias("captures"),
            count_if(has_changed).alias("changes"),
            try_divide(count_if(has_changed), F.count("*") - 1).alias("change_rate"),
            F.max(when(has_changed, col("fetched_at"))).alias("last_change_at"),
        )
        .where("captures > 1")
    )
