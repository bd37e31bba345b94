"""Run a job incrementally over consecutive periods of fetch time.

A pagination chain, or a listing and its detail page, may span several periods. Each run therefore
parses only its own period's pages and upserts the extracted fields, without bodies, into a table of
current pages. The crawl then traverses that table and writes only new or changed records.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagemill.functions.dates import in_utc
from pagemill.operators.unions import union_by_name
from pagemill.scratch import materialize
from pagemill.sources.tables import KeyedTable
from pagemill.sources.warehouse import Warehouse

DEFAULT_PERIOD_BOUNDARIES = (
    datetime(2024, 4, 11, tzinfo=UTC),
    datetime(2024, 4, 21, tzinfo=UTC),
)


def run_by_period(
    update_fn: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    since: datetime | None,
    boundaries: Sequence[datetime],
    until: datetime | None,
    warehouse: str | None,
    **options,
) -> DataFrame:
    """Call ``update_fn`` once per period and union the results with a 1-based ``run`` column.

    A new run starts at each timestamp in ``boundaries`` between ``since`` and ``until``.
    """
    inner_boundaries = [
        boundary
        for boundary in sorted(map(in_utc, boundaries))
        if (not since or boundary > in_utc(since))
        and (not until or boundary < in_utc(until))
    ]
    root = Warehouse(spark, warehouse).root
    results = []
    for run, (start, end) in enumerate(
        pairwise([since, *inner_boundaries, until]), start=1
    ):
        changes = update_fn(
            spark, data_dir, since=start, until=end, warehouse=root, **options
        )
        results.append(changes.select(lit(run).alias("run"), "*"))
    return union_by_name(results)


def merge_with_stored_pages(new_pages: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert one period's current pages and return the current pages across all periods."""
    has_history = table.exists()
    upserted = table.upsert(
        new_pages, order=["seq"], nulls_overwrite=True, keys_are_unique=True
    )
    return materialize(table.read()) if has_history else upserted
