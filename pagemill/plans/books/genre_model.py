"""Predict the genre of books whose product page does not list one."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit, size, when

from pagemill.functions.text import words
from pagemill.plans.books.items import get_latest_field_values
from pagemill.scratch import materialize_and_measure
from pagemill.sources.inputs import read_input
from pagemill.sources.models import (
    EvaluationReport,
    build_hashing_stage,
    load_model,
    publish_model,
    assign_split,
)
from pagemill.sources.warehouse import Warehouse

MODEL_NAME = "book_genre"
GENRE_PROPERTY = "Жанр"


def build_genre_examples(items: DataFrame) -> DataFrame:
    """Return the ``genre``, ``split`` and title ``terms`` of every book that has a title."""
    books = get_latest_field_values(items, "title", "features_books").where(
        "title IS NOT NULL"
    )
    genre = col("features_books")[GENRE_PROPERTY]
    terms = words(col("title"))
    return books.select(
        "url",
        when(genre.isNull(), "score")
        .otherwise(assign_split(col("url")))
        .alias("split"),
        genre.alias("genre"),
        when(size(terms) > 0, terms).otherwise(array(lit("(no words)"))).alias("terms"),
    )


def train_genre_model(
    train_df: DataFrame, hash_width: int | None = None
) -> PipelineModel:
    """Fit Naive Bayes on title terms. Training is count-based and therefore deterministic."""
    indexer = StringIndexer(inputCol="genre", outputCol="label")
    hasher, load_factor = build_hashing_stage(train_df, hash_width)
    return Pipeline(
        stages=[indexer, hasher, NaiveBayes(smoothing=0.3 * load_factor)]
    ).fit(train_df)


def with_predictions(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``predicted`` column, whose value is always a genre seen during training."""
    indexer, *scoring_stages = model.stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([*scoring_stages, decoder]).transform(examples)


def book_genre_model(
    spark: SparkSession,
    data_dir: str,
    *,
    reuse: bool = False,
    hash_width: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Train a genre classifier on titles, and score every book that has a title.

    The model is saved with its accuracy on held-out books and that of a majority-class baseline.
    With ``reuse``, training is skipped and the saved model is used for scoring.
    ``hash_width`` fixes the number of features, which otherwise grows with the vocabulary.
    """
    store = Warehouse(spark, warehouse)
    examples, train_count = materialize_and_measure(
        build_genre_examples(read_input(spark, data_dir, "book_items")),
        count_if(col("split") == "train"),
    )
    if reuse:
        scored = with_predictions(examples, load_model(store, MODEL_NAME))
    elif train_count:
        model = train_genre_model(examples.where("split = 'train'"), hash_width)
        scored = with_predictions(examples, model)
        majority_class = model.stages[0].labels[0]
        accuracies = (
            avg((prediction == col("genre")).cast("double"))
            for prediction in (col("predicted"), lit(majority_class))
        )
        metrics = scored.where("split = 'test'").agg(count("*"), *accuracies).first()
        publish_model(
            store,
            MODEL_NAME,
            model,
            EvaluationReport("accuracy", train_count, *metrics),
        )
    else:
        scored = examples.withColumn("predicted", lit(None).cast("string"))
    return scored.select("url", "split", "genre", "predicted")
