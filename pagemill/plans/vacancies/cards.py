"""Extract and analyze vacancy cards from all captured listing pages, regardless of search."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, max_by, struct, when

from pagemill.functions.amounts import parse_salary_columns
from pagemill.operators.captures import read_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.latest import latest_per_key
from pagemill.operators.required import filter_valid_items
from pagemill.plans.vacancies.collection import get_current_vacancies
from pagemill.sites.layouts import BOARD_A_CARDS, BOARD_A_DETAIL, VACANCY_CARDS
from pagemill.sources.inputs import read_input


def extract_vacancy_cards(responses: DataFrame) -> DataFrame:
    """Extract cards from both boards' successful listing pages, including ads and invalid cards."""
    specs = {kind: {"cards": cards} for kind, cards in VACANCY_CARDS.items()}
    return explode_items(
        read_pages(responses, specs), "cards", ["seq", "kind", "fetched_at"]
    )


def get_latest_sightings(cards: DataFrame) -> DataFrame:
    """Return the latest sighting (a card with both a title and a link) for each link."""
    return latest_per_key(filter_valid_items(cards), ["link"], ["seq", "pos"])


def vacancy_columns() -> list[Column]:
    """Return the columns that map card fields to the vacancy collection's schema."""
    return [
        col("title").alias("vacancy_name"),
        col("company").alias("company_name"),
        col("link").alias("vacancy_link"),
        *parse_salary_columns(col("pay")),
    ]


def vacancy_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every valid vacancy card on the captured listing pages of both boards."""
    cards = filter_valid_items(
        extract_vacancy_cards(read_input(spark, data_dir, "responses"))
    )
    return cards.select("seq", "pos", "kind", "fetched_at", *vacancy_columns())


def well_paid_vacancies_from_pages(
    spark: SparkSession, data_dir: str, *, threshold: int = 200_000
) -> DataFrame:
    """Find vacancies whose latest listing card has a minimum salary of at least ``threshold``.

    Currency is ignored, as are higher offers on earlier cards.
    """
    latest_cards = get_latest_sightings(
        extract_vacancy_cards(read_input(spark, data_dir, "responses"))
    )
    return (
        latest_cards.select(*vacancy_columns(), "kind", "seq")
        .where(col("salary_min") >= threshold)
        .select(
            "vacancy_link",
            "vacancy_name",
            "company_name",
            "salary_min",
            "salary_max",
            "salary_currency",
            "kind",
            "seq",
        )
    )


def vacancy_crawl_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff captured listings against the collection, labeling links new, gone, same or repriced."""
    stored_offers = get_current_vacancies(
        read_input(spark, data_dir, "stored_vacancies"),
        ["salary_min", "salary_max", "salary_currency"],
    ).select(
        "vacancy_link",
        _offer_struct(
            col("salary_min"), col("salary_max"), col("salary_currency")
        ).alias("old"),
    )
    crawled_offers = get_latest_sightings(
        extract_vacancy_cards(read_input(spark, data_dir, "responses"))
    ).select(col("link").alias("vacancy_link"), _parse_offer("pay").alias("new"))
    change_type = (
        when(isnull("old"), "new")
        .when(isnull("new"), "gone")
        .when(col("old") == col("new"), "same")
        .otherwise("repriced")
    )
    return stored_offers.join(crawled_offers, "vacancy_link", "full").select(
        "vacancy_link",
        change_type.alias("change"),
        *_flatten_offer("old"),
        *_flatten_offer("new"),
    )


def listing_detail_pay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find board A vacancies whose salary differs between the latest card and the detail page.

    Each detail page is treated as an extra card for its link, so the comparison needs only one
    scan and one aggregation.
    """
    specs = {
        "jobs_a_list": {"cards": BOARD_A_CARDS.only("title", "link", "pay")},
        "jobs_a_detail": BOARD_A_DETAIL,
    }
    detail_as_cards = expr("array(struct('' AS title, url AS link, detail_pay AS pay))")
    pages = read_pages(read_input(spark, data_dir, "responses"), specs)
    cards = filter_valid_items(
        explode_items(
            pages.withColumn("cards", coalesce("cards", detail_as_cards)), "cards"
        )
    )

    def latest_offer(kind: str) -> Column:
        return max_by("offer", when(col("kind") == kind, struct("seq", "pos")))

    return (
        cards.withColumn("offer", _parse_offer("pay"))
        .groupBy(col("link").alias("vacancy_link"))
        .agg(
            latest_offer("jobs_a_list").alias("card"),
            latest_offer("jobs_a_detail").alias("detail"),
        )
        .where("card != detail")
        .select("vacancy_link", *_flatten_offer("card"), *_flatten_offer("detail"))
    )


def _offer_struct(salary_min: Column, salary_max: Column, currency: Column) -> Column:
    return struct(
        salary_min.alias("min"), salary_max.alias("max"), currency.alias("currency")
    )


def _parse_offer(text_column: str) -> Column:
    salary_min, salary_max, currency, _ = parse_salary_columns(col(text_column))
    return _offer_struct(salary_min, salary_max, currency)


def _flatten_offer(offer_column: str) -> list[Column]:
    return [
        col(offer_column)[field].alias(f"{offer_column}_{field}")
        for field in ("min", "max", "currency")
    ]
