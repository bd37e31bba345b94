"""Skew-safe operations on ``id -> label`` mappings, where one label may cover most of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = labels.select(col("id").alias(endpoint), "label")
        labelled = skew_join(edges, lookup, [endpoint], spread_by=other_endpoint)
        edges = labelled.withColumnRenamed("label", f"{endpoint}_label")
    return edges.drop("src", "dst").withColumnsRenamed(
        {"src_label": "src", "dst_label": "dst"}
    )


def compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose ``id -> label`` mappings in order; labels missing from a later mapping are kept."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        lookup = labels.selectExpr("id AS label", "label AS later")
        joined = skew_join(mapping, lookup, ["label"], "left", spread_by="id")
        labels = joined.withColumn("label", coalesce("later", "label")).drop("later")
    return labels


def summarize_groups(labels: DataFrame) -> DataFrame:
    """Return each ``id`` with the ``smallest`` id and the ``size`` of its label group."""
    labels = materialize(labels.select("id", "label"))
    group_stats = labels.groupBy("label").agg(
        F.min("id").alias("smallest"), count("*").alias("size")
    )
    return skew_join(labels, group_stats, ["label"], spread_by="id").drop("label")
