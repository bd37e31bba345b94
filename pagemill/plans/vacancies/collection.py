"""Search and compact the append-only vacancy collection, where links repeat across loads."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from numbers import Integral

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from pagemill.functions.dates import to_microseconds
from pagemill.operators.latest import last_non_null, latest_per_key
from pagemill.operators.skew import skew_join
from pagemill.sources.inputs import read_input
from pagemill.sources.schemas import VACANCY_COLUMNS
from pagemill.sources.warehouse import Warehouse

ROUBLES = "руб"

_FIELDS = tuple(name for name in VACANCY_COLUMNS if name != "vacancy_link")


def get_current_vacancies(
    collection: DataFrame, fields: Sequence[str] = _FIELDS
) -> DataFrame:
    """Return one row per link, with ``fields`` from its most recently inserted record."""
    rows_with_link = collection.where("vacancy_link IS NOT NULL")
    versions = rows_with_link.select(
        "vacancy_link", col("record_id").alias("_order"), *fields
    )
    return latest_per_key(versions, ["vacancy_link"], ["_order"]).drop("_order")


def min_pay_in_roubles() -> Column:
    """Return the minimum salary if it is positive and in roubles, otherwise null."""
    has_rouble_salary = (col("salary_currency") == ROUBLES) & (col("salary_min") > 0)
    return when(has_rouble_salary, col("salary_min"))


def search_vacancies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 0,
    by_agreement: bool = False,
) -> DataFrame:
    """Filter the collection by minimum salary, or to vacancies with no stated salary.

    Maximum salary and currency are ignored. ``by_agreement`` overrides ``threshold``.
    """
    if not by_agreement:
        _validate_threshold(threshold)
    predicate = (
        col("by_agreement") if by_agreement else col("salary_min") >= int(threshold)
    )
    collection = read_input(spark, data_dir, "stored_vacancies")
    return collection.where(predicate).select("record_id", *VACANCY_COLUMNS)


def vacancy_search_min_salary(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = (0, 200_000)
) -> DataFrame:
    """Run the minimum salary search for several thresholds in one scan of the collection."""
    for threshold in thresholds:
        _validate_threshold(threshold)
    sorted_thresholds = sorted({int(threshold) for threshold in thresholds} or {0})
    return (
        search_vacancies(spark, data_dir, threshold=sorted_thresholds[0])
        .select(
            explode(lit(sorted_thresholds).cast("array<bigint>")).alias("threshold"),
            "*",
        )
        .where("salary_min >= threshold")
    )


def vacancy_search_by_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the collection for vacancies with no stated salary."""
    return search_vacancies(spark, data_dir, by_agreement=True)


def _validate_threshold(threshold: object) -> None:
    if isinstance(threshold, bool) or not isinstance(threshold, Integral):
        raise ValueError(f"A pay threshold must be a whole number, not {threshold!r}.")


def recent_vacancies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    period: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return vacancies loaded in the last ``period``, flagging links not seen before it as new.

    The period ends at ``as_of`` (treated as UTC if naive), which defaults to the latest load time.
    """
    collection = read_input(spark, data_dir, "stored_vacancies")
    stored_at = col("stored_at")
    if as_of is None:
        end_micros = collection.agg(unix_micros(F.max(stored_at))).first()[0] or 0
    else:
        aware_as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
        end_micros = to_microseconds(aware_as_of - datetime.fromtimestamp(0, UTC))
    start, end = (
        timestamp_micros(lit(micros))
        for micros in (end_micros - to_microseconds(period), end_micros)
    )
    rows_with_link = collection.where("vacancy_link IS NOT NULL")
    recent_rows = rows_with_link.where((stored_at > start) & (stored_at <= end))
    known_links = (
        rows_with_link.where(stored_at <= start)
        .selectExpr("vacancy_link", "true AS known")
        .distinct()
    )
    return skew_join(
        recent_rows, known_links, ["vacancy_link"], "left", spread_by="record_id"
    ).selectExpr(
        "record_id",
        "vacancy_link",
        "vacancy_name",
        "salary_min",
        "stored_at",
        "known IS NULL AS is_new",
    )


def compact_vacancies(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write a copy of the collection deduplicated by link, with each field's last non-null value."""
    collection = read_input(spark, data_dir, "stored_vacancies")
    store = Warehouse(spark, warehouse)
    store["rejected_vacancies"].replace(collection.where("vacancy_link IS NULL"))
    compacted = (
        collection.where("vacancy_link IS NOT NULL")
        .groupBy("vacancy_link")
        .agg(
            *last_non_null(_FIELDS, ["record_id"]),
            count("*").alias("copies"),
            F.min("stored_at").alias("first_stored_at"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    return store["compacted_vacancies"].replace(compacted)
