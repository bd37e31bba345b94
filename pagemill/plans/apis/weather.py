"""Look up city temperatures using a geocoding API and a weather API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, get, lit, max_by

from pagemill.functions.binding import prevent_inlining
from pagemill.functions.dates import to_utc_date
from pagemill.functions.payloads import (
    parse_json_array,
    parse_json_element,
    parse_json_object,
)
from pagemill.functions.urls import query_parameter
from pagemill.operators.captures import filter_successful_pages
from pagemill.operators.skew import skew_join
from pagemill.plans.apis.answers import get_first_successful_responses
from pagemill.scratch import materialize
from pagemill.sites.addresses import geocode_url
from pagemill.sources.inputs import read_input_or_values, read_input

CANDIDATE_SCHEMA = "lat DOUBLE, lon DOUBLE"
READING_SCHEMA = "name STRING, main STRUCT<temp: DOUBLE>"


def geocode_cities(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each distinct ``city`` with the ``lat`` and ``lon`` of its top match, if any."""
    top_match = parse_json_element(
        get(parse_json_array(col("body")), 0), CANDIDATE_SCHEMA
    )
    lookups = (
        cities.select("city")
        .dropna()
        .distinct()
        .withColumn("key", geocode_url(col("city")))
    )
    coordinates = get_first_successful_responses(
        responses, "geocode", col("url"), top_match
    )
    return lookups.join(coordinates, "key", "left").select("city", "answer.*")


def geocode(
    spark: SparkSession, data_dir: str, *, cities: Sequence[str] | None = None
) -> DataFrame:
    """Look up the coordinates of ``cities``, defaulting to all input cities."""
    cities_df = read_input_or_values(spark, data_dir, "cities", city=cities)
    return geocode_cities(cities_df, read_input(spark, data_dir, "responses"))


def city_weather_lookup(
    spark: SparkSession, data_dir: str, *, cities: Sequence[str] | None = None
) -> DataFrame:
    """Geocode each city, then look up its temperature in °C.

    ``cities`` defaults to all input cities. Failed lookups produce nulls.
    """
    geocoded = materialize(geocode(spark, data_dir, cities=cities))
    readings = get_first_successful_responses(
        read_input(spark, data_dir, "responses"),
        "weather",
        _place(*_parse_request_coordinates()),
        parse_json_object(col("body"), READING_SCHEMA),
    )
    keyed = geocoded.withColumn("key", _place(col("lat"), col("lon")))
    joined = skew_join(keyed, readings, ["key"], "left", spread_by="city")
    return joined.select("city", "lat", "lon", "answer.name", "answer.main.temp")


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every captured temperature reading with its request coordinates."""
    lat, lon = _parse_request_coordinates()
    return (
        filter_successful_pages(read_input(spark, data_dir, "responses"), "weather")
        .where(
            (F.abs(lat.try_cast("double")) <= 180)
            & (F.abs(lon.try_cast("double")) <= 180)
        )
        .withColumn(
            "reading", prevent_inlining(parse_json_object(col("body"), READING_SCHEMA))
        )
        .select(
            "seq",
            "fetched_at",
            _normalize_coordinate(lat).alias("lat"),
            _normalize_coordinate(lon).alias("lon"),
            "reading.name",
            "reading.main.temp",
        )
        .dropna(subset=["lat", "lon", "temp"])
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all captured temperatures by location and UTC day."""
    readings = weather_readings(spark, data_dir)
    return readings.groupBy(
        "lat", "lon", to_utc_date(col("fetched_at")).alias("day")
    ).agg(
        max_by("name", "seq").alias("name"),
        count("*").alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        avg("temp").alias("mean_temp"),
    )


def _parse_request_coordinates() -> tuple[Column, Column]:
    return query_parameter(col("url"), "lat"), query_parameter(col("url"), "lon")


def _normalize_coordinate(value: Column) -> Column:
    """Cast to seven decimal places so numeric values and their URL strings compare equal."""
    return value.try_cast("decimal(10,7)")


def _place(lat: Column, lon: Column) -> Column:
    """Build a location join key, which is null if either coordinate is null."""
    return concat(
        _normalize_coordinate(lat).cast("string"),
        lit(" "),
        _normalize_coordinate(lon).cast("string"),
    )
