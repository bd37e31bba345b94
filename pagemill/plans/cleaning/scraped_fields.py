"""Jobs that parse raw scraped field fragments into typed values and assembled items."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from pagemill.functions import text
from pagemill.functions.amounts import CURRENCIES, counter, parse_salary_columns, price
from pagemill.functions.dates import stated_day, strip_iso_time
from pagemill.operators.latest import earliest_per_key
from pagemill.operators.stages import FieldRule, assemble_items, join_with, take_first
from pagemill.sources.inputs import read_input

BOOK_RULES = {
    "title": FieldRule(each=text.strip_space, output=join_with(" ")),
    "url": FieldRule(output=take_first()),
    "price": FieldRule(output=take_first(then=price)),
}


def normalize_salaries(
    spark: SparkSession,
    data_dir: str,
    *,
    currencies: Sequence[str] = CURRENCIES,
    iso_codes: bool = True,
) -> DataFrame:
    """Parse salary strings into bounds, a currency and a flag for unspecified salaries."""
    salary_cols = parse_salary_columns(
        array_join("fragments", ""), currencies, iso_codes
    )
    return _read_fields_by_name(spark, data_dir, "salary").select(
        "field_id", *salary_cols
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices as whole currency units, ignoring any second fragment (the old price)."""
    amount = price(text.first_non_blank(col("fragments")))
    return _read_fields_by_name(spark, data_dir, "price").select(
        "field_id", amount.alias("price")
    )


def normalize_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse like, share and view counters as integers."""
    value = counter(text.first_non_blank(col("fragments")))
    counters = _read_fields_by_name(spark, data_dir, "likes", "share", "views")
    return counters.select("field_id", "field_name", value.alias("value"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned date string with its parsed calendar date, if it contains one."""
    date_text = strip_iso_time(text.clean(text.first_non_blank(col("fragments"))))
    dates = _read_fields_by_name(spark, data_dir, "date").select(
        "field_id", date_text.alias("date_text")
    )
    return dates.withColumn("published_on", stated_day(col("date_text")))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine text fragments into one cleaned string per field.

    Title fragments are joined with spaces and post fragments with newlines. Company name and
    salary fragments are parts of a single phrase, so they are concatenated.
    """
    field_name = col("field_name")
    fragments = col("fragments")
    value = (
        when(field_name == "title", text.join_fragments(fragments, " "))
        .when(field_name == "text", text.join_fragments(fragments, "\n"))
        .otherwise(text.concatenated(fragments))
    )
    text_fields = _read_fields_by_name(
        spark, data_dir, "title", "text", "company", "salary"
    )
    return text_fields.select("field_id", "field_name", value.alias("value"))


def first_available(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = ("gallery", "cover")
) -> DataFrame:
    """Select each book's images from the first non-empty field in ``sources``.

    Only counts and minimums are aggregated, so this scales to any number of rows per book.
    """
    preference = array_position(lit(list(sources)), col("field_name"))
    image_urls = when(preference > 0, text.filter_non_empty(col("fragments")))
    images = _read_fields_by_entity(spark, data_dir, "book").select(
        "item_id",
        "field_id",
        "field_name",
        posexplode_outer(image_urls).alias("place", "image"),
    )
    # Rank rows without an image last, as a fallback that keeps books with no images in the result.
    has_image = isnotnull("image")
    candidates = images.groupBy(
        "item_id",
        when(has_image, col("field_name")).alias("source"),
        when(has_image, preference).otherwise(len(sources) + 1).alias("preference"),
    ).agg(
        min_by("image", struct("field_id", "place")).alias("first_image"),
        count_distinct("image").cast("int").alias("images"),
    )
    return earliest_per_key(candidates, ["item_id"], ["preference"]).drop("preference")


def field_processors(
    spark: SparkSession,
    data_dir: str,
    *,
    entity: str = "book",
    rules: Mapping[str, FieldRule] = BOOK_RULES,
) -> DataFrame:
    """Assemble an entity's items by applying each field's input and output processors."""
    return assemble_items(_read_fields_by_entity(spark, data_dir, entity), rules)


def _read_fields_by_name(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_input(spark, data_dir, "scraped_fields").where(
        col("field_name").isin(*names)
    )


def _read_fields_by_entity(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    return read_input(spark, data_dir, "scraped_fields").where(col("entity") == entity)
