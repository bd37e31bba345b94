"""List the repositories of accounts on a code hosting site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, posexplode, transform

from pagemill.functions.payloads import parse_json_array, parse_json_element
from pagemill.functions.text import title_case
from pagemill.plans.apis.answers import get_first_successful_responses
from pagemill.sites.addresses import repos_url
from pagemill.sources.inputs import read_input_or_values, read_input
from pagemill.sources.warehouse import Warehouse


def repo_lists(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ordered repository ``names`` for each ``username`` with a parseable response."""
    repos = parse_json_array(col("body"))
    names = array_compact(
        transform(repos, lambda repo: parse_json_element(repo, "name STRING")["name"])
    )
    lookups = (
        accounts.select("username")
        .distinct()
        .withColumn("key", repos_url(col("username")))
    )
    matched = lookups.join(
        get_first_successful_responses(responses, "repos", col("url"), names), "key"
    )
    return matched.where("answer IS NOT NULL").selectExpr("username", "answer AS names")


def repo_list_export(
    spark: SparkSession,
    data_dir: str,
    *,
    usernames: Sequence[str] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Save each account's repository names as a JSON array, and number them for display.

    Looks up ``usernames``, defaulting to all input accounts. Lists are upserted for the accounts
    that are found; all other stored lists are left unchanged.
    """
    accounts = read_input_or_values(
        spark, data_dir, "code_accounts", username=usernames
    )
    account_repos = repo_lists(accounts, read_input(spark, data_dir, "responses"))
    exported = Warehouse(spark, warehouse)["repo_lists"].upsert(
        account_repos, keys_are_unique=True
    )
    return exported.select("username", posexplode("names").alias("pos", "name")).select(
        "username",
        (col("pos") + 1).alias("repo_no"),
        "name",
        title_case(col("name")).alias("display_name"),
    )
