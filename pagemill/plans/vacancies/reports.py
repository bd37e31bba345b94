"""Pay reports built from the vacancy collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    lower,
    percentile_approx,
    struct,
    when,
)

from pagemill.functions.text import clean, normalize_match_key
from pagemill.operators import running
from pagemill.operators.latest import top_n_per_key
from pagemill.operators.running import with_running_columns
from pagemill.operators.search import find_substring_matches
from pagemill.operators.skew import skew_join
from pagemill.plans.vacancies.collection import (
    min_pay_in_roubles,
    get_current_vacancies,
)
from pagemill.scratch import materialize
from pagemill.sites.addresses import BOARD_A_SITE, BOARD_B_SITE
from pagemill.sources.inputs import read_input


def saved_search_top_offers(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the highest-paying rouble offers for each saved vacancy search.

    A search matches current vacancies on either board whose name contains its keyword, ignoring
    case; an empty keyword matches all. ``matches`` is the match count before the ``top`` limit.
    """
    vacancies_df = get_current_vacancies(
        read_input(spark, data_dir, "stored_vacancies"),
        ["vacancy_name", "salary_min", "salary_currency"],
    )
    offers_df = vacancies_df.select(
        lower("vacancy_name").alias("text"),
        "vacancy_link",
        min_pay_in_roubles().alias("salary_min"),
    ).dropna()
    searches_df = (
        read_input(spark, data_dir, "searches")
        .where(col("site").isin("jobs_a", "jobs_b"))
        .select("search_id", lower(coalesce("keyword", lit(""))).alias("keyword"))
    )

    # Match distinct keywords against distinct names. Only each name's top N offers can qualify.
    rank_order = [desc("salary_min"), "vacancy_link"]
    candidates_by_name = top_n_per_key(offers_df, ["text"], rank_order, top).groupBy(
        "text"
    )
    names_df = candidates_by_name.agg(
        collect_list(struct("vacancy_link", "salary_min")).alias("best")
    )
    names_df = materialize(names_df.join(offers_df.groupBy("text").count(), "text"))
    matched_df = materialize(find_substring_matches(searches_df, names_df).drop("text"))
    top_offers_df = top_n_per_key(
        matched_df.select("keyword", inline("best")), ["keyword"], rank_order, top
    )
    match_counts_df = matched_df.groupBy("keyword").agg(F.sum("count").alias("matches"))
    return skew_join(
        searches_df,
        top_offers_df.join(match_counts_df, "keyword"),
        ["keyword"],
        spread_by="search_id",
    ).select("search_id", "place", "vacancy_link", "salary_min", "matches")


def employer_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vacancy counts and exact rouble pay statistics for each employer.

    The median is computed from cumulative counts over distinct amounts, which avoids collecting
    all of an employer's offers in a single task.
    """
    vacancies_df = get_current_vacancies(
        read_input(spark, data_dir, "stored_vacancies"),
        ["company_name", "salary_min", "salary_currency", "by_agreement"],
    )
    pay_counts_df = materialize(
        vacancies_df.groupBy(
            clean(col("company_name")).alias("company"),
            min_pay_in_roubles().alias("pay"),
        )
        .agg(
            count("*").alias("vacancies"), count_if("by_agreement").alias("without_pay")
        )
        .where("company IS NOT NULL")
        .withColumn("offers", expr("IF(pay IS NULL, 0, vacancies)"))
    )
    cumulative_df = with_running_columns(
        pay_counts_df,
        ["company"],
        ["pay"],
        below=running.sum_before("offers"),
        total=running.sum_per_key("offers"),
    )
    is_median_row = expr("2 * below <= total AND 2 * (below + offers) >= total")
    return cumulative_df.groupBy("company").agg(
        F.sum("vacancies").alias("vacancies"),
        F.sum("without_pay").alias("without_pay"),
        F.sum("offers").alias("rouble_offers"),
        F.min("pay").alias("lowest"),
        avg(when(is_median_row, col("pay"))).alias("median"),
        F.max("pay").alias("highest"),
    )


def vacancy_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vacancy's pay history (SCD Type 2), with a validity period per version.

    Consecutive loads with equal pay form one version; reverting to earlier pay starts a new one.
    """
    pay_columns = ["salary_min", "salary_max", "salary_currency"]
    loads_df = (
        read_input(spark, data_dir, "stored_vacancies")
        .dropna(subset=["vacancy_link", *pay_columns])
        .select(
            "vacancy_link", "stored_at", "record_id", struct(*pay_columns).alias("pay")
        )
    )
    sequenced_df = with_running_columns(
        loads_df,
        ["vacancy_link"],
        ["stored_at", "record_id"],
        next_load=running.lead_value(struct("pay", "stored_at")),
        earlier=running.row_index(),
        first_at=running.min_before("stored_at"),
    )
    version_ends_df = materialize(
        sequenced_df.where("NOT pay <=> next_load.pay").selectExpr(
            "vacancy_link",
            "pay",
            "earlier + 1 AS loads",
            "least(first_at, stored_at) AS first_at",
            "next_load.stored_at AS valid_to",
        )
    )
    versions_df = with_running_columns(
        version_ends_df,
        ["vacancy_link"],
        ["loads"],
        last_run=running.lag_value(struct("loads", "valid_to")),
        earlier=running.row_index(),
    )
    return versions_df.selectExpr(
        "vacancy_link",
        "CAST(earlier + 1 AS INT) AS version",
        "pay.*",
        "coalesce(last_run.valid_to, first_at) AS valid_from",
        "valid_to",
        "loads - coalesce(last_run.loads, 0) AS copies",
    )


def cross_board_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that an employer posts on both boards, with the highest rouble pay on each.

    Names and companies match regardless of case, spacing and punctuation.
    """
    vacancies_df = get_current_vacancies(
        read_input(spark, data_dir, "stored_vacancies"),
        ["vacancy_name", "company_name", "salary_min", "salary_currency", "site"],
    )
    is_board_a = col("site") == BOARD_A_SITE
    is_board_b = col("site") == BOARD_B_SITE
    return (
        vacancies_df.groupBy(
            normalize_match_key(col("vacancy_name")).alias("name_key"),
            normalize_match_key(col("company_name")).alias("company_key"),
        )
        .agg(
            count_if(is_board_a).alias("links_a"),
            count_if(is_board_b).alias("links_b"),
            F.max(when(is_board_a, min_pay_in_roubles())).alias("best_a"),
            F.max(when(is_board_b, min_pay_in_roubles())).alias("best_b"),
        )
        .where("links_a > 0 AND links_b > 0 AND name_key != '' AND company_key != ''")
    )


def approx_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of offered pay per board and currency.

    Each estimate is an observed value whose rank is within 0.1% of the exact rank.
    """
    required_columns = ["site", "salary_currency", "salary_min"]
    vacancies_df = get_current_vacancies(
        read_input(spark, data_dir, "stored_vacancies"), required_columns
    )
    return (
        vacancies_df.dropna(subset=required_columns)
        .where("salary_min > 0")
        .groupBy("site", "salary_currency")
        .agg(
            count("*").alias("vacancies"),
            percentile_approx("salary_min", [0.1, 0.5, 0.9], 1000).alias("p"),
        )
        .selectExpr(
            "site",
            "salary_currency",
            "vacancies",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
        )
    )
