"""Streaming jobs that enqueue discovered links for the fetcher and detect unanswered requests."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from pagemill.functions.dates import to_microseconds
from pagemill.operators import running
from pagemill.operators.captures import is_good
from pagemill.operators.running import with_running_columns
from pagemill.operators.skew import skew_join
from pagemill.plans.crawling.links import filter_onsite_links
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming.runner import (
    FILES_PER_BATCH,
    read_input_stream,
    deduplicate_stream,
    run_stream,
)

# Tie-break order for equal timestamps, chosen so that both window bounds are inclusive.
_OPENS, _ATTEMPT, _CLOSES = -1, 0, 1
_MICROSECONDS_PER_DAY = to_microseconds(timedelta(days=1))
# Filter the event log scan by day only if a batch covers at most this many distinct days.
_MAX_SPANS = 32


def stream_new_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Append each newly discovered on-site URL to the fetcher's queue exactly once.

    A link marked ``dont_filter`` is enqueued once per occurrence and does not mark its URL as
    seen. Returns the number of times each URL was enqueued.
    """
    store = Warehouse(spark, warehouse)
    is_forced = col("dont_filter").eqNullSafe(True)
    requests = filter_onsite_links(
        read_input_stream(spark, data_dir, "found_links", files_per_batch)
    ).select(
        "url",
        is_forced.alias("forced"),
        when(is_forced, col("link_id")).alias("mention"),
    )
    queue = store["request_queue"]
    run_stream(
        deduplicate_stream(requests), store, "new_requests", queue.append, interval
    )
    return queue.read().groupBy("url", "forced").agg(count("*").alias("requests"))


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    patience: timedelta = timedelta(hours=1),
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Report on-site links with no successful response within ``patience`` of their discovery.

    Links and responses are appended to a single event log. Each micro-batch recomputes only the
    links that its events can affect, so late data in either stream corrects the table.
    """
    store = Warehouse(spark, warehouse)
    wait = to_microseconds(patience)
    event_log = store["request_events"]
    outcomes = store["request_outcomes"]

    def write_batch(events: DataFrame, label: str) -> None:
        event_counts = events.groupBy("url", "at", "link_id").agg(
            count_if(isnull("link_id")).alias("tried"), count_if("good").alias("good")
        )
        has_history = event_log.exists()
        affected_events = new_events = event_log.append(event_counts, label).dropna(
            subset=["url", "at"]
        )
        if has_history:
            # All events in this batch are included, so only earlier batches need to be searched.
            prior_events = get_affected_events(
                new_events, event_log.read_before(label), wait
            )
            affected_events = new_events.unionByName(materialize(prior_events))
        outcomes.upsert(
            request_outcomes(affected_events, wait), keys_are_unique=True, label=label
        )

    links = filter_onsite_links(
        read_input_stream(spark, data_dir, "found_links", files_per_batch)
    ).select("url", unix_micros("found_at").alias("at"), "link_id")
    attempts = read_input_stream(spark, data_dir, "responses", files_per_batch).select(
        "url", unix_micros("fetched_at").alias("at"), is_good().alias("good")
    )
    event_stream = links.unionByName(attempts, allowMissingColumns=True)
    run_stream(event_stream, store, "unanswered", write_batch, interval)
    return (
        outcomes.read()
        .where("NOT answered")
        .selectExpr("link_id", "url", "found_at", "attempts AS failed_attempts")
    )


def get_affected_events(
    new_events: DataFrame, event_log: DataFrame, wait: int
) -> DataFrame:
    """Return the logged links that ``new_events`` can affect, and the attempts to recompute them.

    Events are bucketed into time slots of ``wait`` microseconds. An attempt can only answer links
    to its URL in the same or the previous slot, so a late row reprocesses just those slots rather
    than all subsequent history.
    """
    slot_micros = max(wait, 1)
    slot = expr(f"(at - pmod(at, {slot_micros}L)) DIV {slot_micros}L")
    is_link = isnotnull("link_id")
    # Only attempts are needed from the slot that follows the event's own slot.
    slot_range = sequence(slot - (~is_link).cast("long"), slot + 1)
    event_slots = new_events.select(
        "url", slot.alias("own"), explode(slot_range).alias("slot")
    )
    affected_slots, days = materialize_and_measure(
        event_slots.groupBy("url", "slot").agg(
            expr("bool_or(slot <= own) AS is_reopened")
        ),
        # Collects one value per day, regardless of the row count.
        collect_set(floor(col("slot") * slot_micros / _MICROSECONDS_PER_DAY)),
    )
    day_filters = (
        col("at").between(
            day * _MICROSECONDS_PER_DAY, (day + 1) * _MICROSECONDS_PER_DAY + slot_micros
        )
        for day in days
    )
    candidates = (
        event_log.where(reduce(or_, day_filters, lit(False)))
        if len(days) <= _MAX_SPANS
        else event_log
    )
    matched = skew_join(
        candidates.withColumn("slot", slot),
        affected_slots,
        ["url", "slot"],
        spread_by="at",
    )
    return matched.where(col("is_reopened") | ~is_link).select(*event_log.columns)


def request_outcomes(events: DataFrame, wait: int) -> DataFrame:
    """Count each link's attempts within ``wait`` microseconds and flag whether any succeeded.

    A range join would blow up on hot URLs such as a home page, pairing every link with every visit.
    Instead, this computes running totals per URL and takes the difference across each link's
    window. ``events`` is scanned more than once, so it should be materialized or cheap to compute.
    """
    event_types = when(isnull("link_id"), lit([_ATTEMPT])).otherwise(
        lit([_OPENS, _CLOSES])
    )
    timeline = events.withColumn("mark", explode(event_types)).withColumn(
        "at", col("at") + when(col("mark") == _CLOSES, wait).otherwise(0)
    )
    running_totals = with_running_columns(
        timeline,
        ["url"],
        ["at", "mark"],
        tried=running.sum_before("tried"),
        succeeded=running.sum_before("good"),
    )
    return (
        running_totals.where("link_id IS NOT NULL")
        .groupBy("url", "link_id")
        .agg(
            timestamp_micros(F.min("at")).alias("found_at"),
            (F.max("tried") - F.min("tried")).alias("attempts"),
            (F.max("succeeded") > F.min("succeeded")).alias("answered"),
        )
    )
