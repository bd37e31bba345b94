"""Detect selector drift caused by job board markup changes and propose replacement selectors."""

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    when,
)
from pyspark.sql.types import MapType, StringType

from pagemill.functions.amounts import parse_salary_columns
from pagemill.functions.dates import to_utc_date
from pagemill.functions.text import empty_to_null, normalize_match_key
from pagemill.markup.selectors import Selector
from pagemill.markup.tree import DocumentIndex
from pagemill.operators.captures import read_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.fields import Field, Items
from pagemill.operators.latest import top_n_per_key
from pagemill.operators.required import filter_valid_items
from pagemill.operators.skew import skew_join
from pagemill.plans.vacancies.cards import extract_vacancy_cards
from pagemill.scratch import materialize
from pagemill.sites.layouts import VACANCY_CARDS
from pagemill.sources.inputs import read_input

WATCHED_FIELDS = ("company", "pay")

_DRIFT_KEYS = ["kind", "day", "field"]
_CSS_IDENTIFIER = re.compile(r"[A-Za-z_][\w-]*", re.ASCII)


def compute_fill_rates(sightings: DataFrame) -> DataFrame:
    """Compute each watched field's fill rate per page kind, both by UTC day and overall."""
    counts = sightings.groupBy("kind", to_utc_date(col("fetched_at")).alias("day")).agg(
        count("*").alias("cards"), *(count(name).alias(name) for name in WATCHED_FIELDS)
    )
    baseline_window = Window.partitionBy("kind", "field")
    return (
        counts.unpivot(
            ["kind", "day", "cards"], list(WATCHED_FIELDS), "field", "filled"
        )
        .select(
            *_DRIFT_KEYS,
            "cards",
            "filled",
            (col("filled") / col("cards")).alias("fill_rate"),
            (
                F.sum("filled").over(baseline_window)
                / F.sum("cards").over(baseline_window)
            ).alias("usual_rate"),
        )
        .withColumn("drifted", _has_drifted())
    )


def _has_drifted() -> Column:
    return col("fill_rate") < col("usual_rate") / 2


def selector_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a board's company or pay fill rate is below half its baseline."""
    return compute_fill_rates(
        filter_valid_items(
            extract_vacancy_cards(read_input(spark, data_dir, "responses"))
        )
    )


def selector_repair(
    spark: SparkSession, data_dir: str, *, min_match_rate: float = 0.5
) -> DataFrame:
    """Propose a replacement selector for each field and day that drifted.

    Vacancies stay listed for weeks, so many of the values that the old selector now misses are
    known from the collection or from other days. The selector that matches the most of these
    ``examples`` is proposed. The proposal is null if no candidate reaches ``min_match_rate``, for
    example when the site has removed the field.
    """
    responses = read_input(spark, data_dir, "responses")
    sightings = materialize(filter_valid_items(extract_vacancy_cards(responses)))
    drifts = compute_fill_rates(sightings).where("drifted")
    known_values = _collect_known_values(
        sightings, read_input(spark, data_dir, "stored_vacancies")
    )
    return propose_selectors(responses, drifts, known_values, min_match_rate)


def redesign_selector_repair(
    spark: SparkSession, data_dir: str, *, min_match_rate: float = 0.5
) -> DataFrame:
    """Propose selectors for each day of a later response log that may contain only new markup.

    Such a log has no baseline of its own, so a field counts as drifted when its fill rate is below
    half of its rate in the main log.
    """
    baseline_cards = materialize(
        filter_valid_items(
            extract_vacancy_cards(read_input(spark, data_dir, "responses"))
        )
    )
    baseline_rates = (
        compute_fill_rates(baseline_cards)
        .select("kind", "field", "usual_rate")
        .distinct()
    )
    responses = read_input(spark, data_dir, "redesign_responses")
    fill_rates = compute_fill_rates(
        filter_valid_items(extract_vacancy_cards(responses))
    ).drop("usual_rate")
    drifts = fill_rates.join(baseline_rates, ["kind", "field"]).where(_has_drifted())
    known_values = _collect_known_values(
        baseline_cards, read_input(spark, data_dir, "stored_vacancies")
    )
    return propose_selectors(responses, drifts, known_values, min_match_rate)


def propose_selectors(
    responses: DataFrame,
    drifts: DataFrame,
    known_values: DataFrame,
    min_match_rate: float,
) -> DataFrame:
    """For each drift, return the selector that extracts the most ``known_values`` from the pages."""
    drifts = materialize(drifts.select(*_DRIFT_KEYS))
    known_values = materialize(known_values)
    candidates = materialize(_extract_candidate_values(responses, drifts))
    example_counts = (
        candidates.select(*_DRIFT_KEYS, "link")
        .distinct()
        .join(known_values.select("link", "field").distinct(), ["link", "field"])
        .groupBy(*_DRIFT_KEYS)
        .agg(count("*").alias("examples"))
    )
    scores = (
        skew_join(
            candidates, known_values, ["link", "field", "value"], spread_by="selector"
        )
        .groupBy(*_DRIFT_KEYS, "selector")
        .agg(count_distinct("link").alias("matched"))
    )
    # On ties, prefer class and attribute selectors: positional ones break more easily in a redesign.
    sort_order = [desc("matched"), col("selector").contains(":nth"), "selector"]
    match_rate = col("matched") / col("examples")
    return (
        drifts.join(example_counts, _DRIFT_KEYS, "left")
        .join(top_n_per_key(scores, _DRIFT_KEYS, sort_order, 1), _DRIFT_KEYS, "left")
        .select(
            *_DRIFT_KEYS,
            _current_selector().alias("old_selector"),
            when(match_rate >= min_match_rate, col("selector")).alias("new_selector"),
            "examples",
            "matched",
            match_rate.alias("match_rate"),
        )
        .fillna(0, ["examples", "matched"])
    )


def _normalize_field_values(
    company: Column, salary_min: Column, salary_max: Column, currency: Column
) -> Column:
    """Explode company and salary into ``field, value`` rows, normalized so that variants match."""
    offer = when(
        (salary_min > 0) | (salary_max > 0),
        concat_ws(" ", salary_min, salary_max, currency),
    )
    values = create_map(
        lit("company"), empty_to_null(normalize_match_key(company)), lit("pay"), offer
    )
    return explode(values).alias("field", "value")


def _parse_field_values(company_column: str, pay_column: str) -> Column:
    salary_min, salary_max, currency, _ = parse_salary_columns(col(pay_column))
    return _normalize_field_values(
        col(company_column), salary_min, salary_max, currency
    )


def _collect_known_values(sightings: DataFrame, collection: DataFrame) -> DataFrame:
    columns = map(col, ("company_name", "salary_min", "salary_max", "salary_currency"))
    stored_values = collection.select("vacancy_link", _normalize_field_values(*columns))
    observed_values = sightings.select("link", _parse_field_values("company", "pay"))
    return observed_values.union(stored_values).dropna().distinct()


def _extract_candidate_values(responses: DataFrame, drifts: DataFrame) -> DataFrame:
    """Extract every candidate selector's value from the cards that are missing a drifted field."""
    # Small enough to broadcast: at most four drifts per calendar day (two boards times two fields).
    drifts = broadcast(drifts)
    day = to_utc_date(col("fetched_at")).alias("day")
    texts_field = Field(
        Selector("*"), _text_by_selector, MapType(StringType(), StringType())
    )
    specs = {
        kind: {"cards": Items(cards.selector, {**cards.fields, "texts": texts_field})}
        for kind, cards in VACANCY_CARDS.items()
    }
    pages = read_pages(
        responses.select("*", day).join(drifts, ["kind", "day"], "semi"), specs
    )
    current_value = coalesce(
        *(when(col("field") == name, col(name)) for name in WATCHED_FIELDS)
    )
    return (
        explode_items(pages.select("kind", day, "cards"), "cards")
        .select("*", explode("texts").alias("selector", "text"))
        .select("*", _parse_field_values("text", "text"))
        .where(current_value.isNull())
        .join(drifts, _DRIFT_KEYS, "semi")
        .select(*_DRIFT_KEYS, "link", "selector", "value")
        .dropna()
        .distinct()
    )


def _text_by_selector(
    page: DocumentIndex, places: Iterator[int]
) -> list[tuple[str, str]]:
    """Return each simple selector for a card's elements, with the text of its first match."""
    first_match, tag_counts = {}, Counter()
    for index in places:
        element = page.elements[index]
        tag_counts[element.tag] += 1
        qualifiers = [f":nth({tag_counts[element.tag]})"]
        for name in filter(_CSS_IDENTIFIER.fullmatch, element.attribute_names()):
            value = element.attribute(name)
            if name == "class":
                qualifiers += [
                    f".{token}"
                    for token in value.split()
                    if _CSS_IDENTIFIER.fullmatch(token)
                ]
            elif _CSS_IDENTIFIER.fullmatch(value):
                qualifiers.append(f"[{name}={value}]")
        for qualifier in qualifiers:
            first_match.setdefault(element.tag + qualifier, index)
    return [
        (selector, "".join(page.text_nodes(index)))
        for selector, index in first_match.items()
    ]


def _current_selector() -> Column:
    cases = (
        when(
            (col("kind") == kind) & (col("field") == name),
            cards.fields[name].selector.path,
        )
        for kind, cards in VACANCY_CARDS.items()
        for name in WATCHED_FIELDS
    )
    return coalesce(*cases)
