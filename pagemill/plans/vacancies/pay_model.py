"""Train and apply a model that estimates pay for vacancies with no stated salary."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    unwrap_udt,
    when,
)

from pagemill.functions.text import normalize_match_key, words
from pagemill.plans.vacancies.collection import (
    min_pay_in_roubles,
    get_current_vacancies,
)
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.inputs import read_input
from pagemill.sources.models import (
    EvaluationReport,
    build_hashing_stage,
    load_model,
    publish_model,
    assign_split,
)
from pagemill.sources.warehouse import Warehouse

MODEL_NAME = "vacancy_pay"

# Pay entered in thousands, or with three extra zeros, would bias a least-squares fit.
# Amounts this many times above or below the typical amount get a near-zero weight.
_OUTLIER_FACTOR = 30
_OUTLIER_WEIGHT = 1e-6
_MAX_LOG_AMOUNT = math.log(2**63)
_MAX_ITERATIONS = 2**31 - 1
_MAX_HASH_FEATURES = 2**31 - 1


def build_pay_examples(vacancies_df: DataFrame) -> DataFrame:
    """Build train, test and scoring examples, with feature terms, from the current vacancies."""
    min_pay = min_pay_in_roubles()
    split = when(min_pay.isNotNull(), assign_split(col("vacancy_link"))).when(
        col("by_agreement"), "score"
    )
    context_terms = array(
        lit("vacancy:"),
        concat_ws(
            ":", lit("company"), normalize_match_key(col("company_name")), lit("")
        ),
        concat_ws(":", lit("site"), "site", lit("")),
    )
    return (
        get_current_vacancies(vacancies_df)
        .select(
            "vacancy_link",
            split.alias("split"),
            log(min_pay).alias("label"),
            concat(words(col("vacancy_name")), context_terms).alias("terms"),
        )
        .where("split IS NOT NULL")
    )


def train_pay_model(
    train_df: DataFrame,
    train_count: int,
    typical_label: float,
    hash_width: int | None = None,
) -> PipelineModel:
    """Fit a ridge regression on log pay, with each word, employer and job board as a feature.

    Every solver iteration updates all coefficients, so only non-empty hash buckets get one.
    Buckets used only by outliers are excluded: their pay multiplier would be almost exactly 1,
    and their tiny variance would greatly increase the number of iterations.
    """
    is_inlier = F.abs(col("label") - typical_label) < math.log(_OUTLIER_FACTOR)
    weighted_df = train_df.withColumn(
        "weight", when(is_inlier, 1.0).otherwise(_OUTLIER_WEIGHT)
    )
    hashing_tf, _ = build_hashing_stage(train_df, hash_width)
    hashed_df, max_weight = materialize_and_measure(
        _with_hashed_features(weighted_df, hashing_tf).select(
            "label", "weight", "slots"
        ),
        F.max("weight"),
    )
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="factors", vocabSize=_MAX_HASH_FEATURES
    )
    vectorizer_model = vectorizer.fit(hashed_df.where(col("weight") == max_weight))
    regression = LinearRegression(
        featuresCol="factors",
        weightCol="weight",
        solver="l-bfgs",
        regParam=0.5 / train_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    # Materialize without column metadata so the bucket list is not shipped with every solver task.
    features_df = materialize(
        vectorizer_model.transform(hashed_df).drop("slots").withMetadata("factors", {})
    )
    return PipelineModel([hashing_tf, vectorizer_model, regression.fit(features_df)])


def _with_hashed_features(examples_df: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Add the hashed ``features`` vector and its non-zero bucket indices as ``slots``."""
    bucket_indices = unwrap_udt("features")["indices"].cast("array<string>")
    return hashing_tf.transform(examples_df).withColumn("slots", bucket_indices)


def with_estimates(examples_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add an ``estimate`` column with the predicted pay in roubles.

    Estimates are rounded to steps of one percent. That is smaller than the model's error, but
    large enough to mask floating-point differences caused by gradient aggregation order.
    """
    clipped_prediction = greatest(lit(0.0), least("prediction", lit(_MAX_LOG_AMOUNT)))
    hashing_tf, *regression_stages = model.stages
    predictions_df = PipelineModel(regression_stages).transform(
        _with_hashed_features(examples_df, hashing_tf)
    )
    return predictions_df.withColumn("estimate", exp(F.round(clipped_prediction, 2)))


def pay_estimate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    reuse: bool = False,
    hash_width: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Train a rouble pay model on vacancy name, employer and board, and estimate missing pay.

    The model is saved with its median log error on the test set, alongside that of a baseline
    that always predicts the median. With ``reuse``, skip training and score with the saved model.
    ``hash_width`` fixes the number of features, which otherwise grows with the vocabulary.
    """
    model_store = Warehouse(spark, warehouse)
    train_label = when(col("split") == "train", col("label"))
    examples_df, (train_count, mean_label, median_label) = materialize_and_measure(
        build_pay_examples(read_input(spark, data_dir, "stored_vacancies")),
        struct(
            count(train_label),
            F.round(avg(train_label), 1),
            percentile_approx(train_label, 0.5),
        ),
    )
    if reuse:
        scored_df = with_estimates(examples_df, load_model(model_store, MODEL_NAME))
    elif train_count:
        model = train_pay_model(
            examples_df.where("split = 'train'"), train_count, mean_label, hash_width
        )
        scored_df = with_estimates(examples_df, model)
        median_errors = (
            percentile_approx(F.abs(prediction - col("label")), 0.5)
            for prediction in (log("estimate"), lit(median_label))
        )
        test_metrics = (
            scored_df.where("split = 'test'").agg(count("*"), *median_errors).first()
        )
        publish_model(
            model_store,
            MODEL_NAME,
            model,
            EvaluationReport("median_log_error", train_count, *test_metrics),
        )
    else:
        scored_df = examples_df.withColumn("estimate", lit(None).cast("double"))
    return scored_df.select("vacancy_link", "split", "estimate")
