"""Inspect warehouse tables written by earlier jobs."""

from pyspark.sql import DataFrame, SparkSession

from pagemill.sources.warehouse import Warehouse


def stored_table(
    spark: SparkSession, data_dir: str, *, name: str = "vacancies"
) -> DataFrame:
    """Read a warehouse table by name, such as news or rejected_items/news."""
    table = Warehouse(spark, data_dir)[name]
    if not table.exists():
        raise FileNotFoundError(f"No job has written {table.path} yet.")
    return table.read()
