"""Save trained models with their evaluation reports and load them in later runs."""

import logging
import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, md5, when

from pagemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FEATURES_PER_TERM = 16
_MIN_FEATURES = 1 << 14


class EvaluationReport(NamedTuple):
    """Test set scores of a model and of a constant-prediction baseline."""

    metric: str
    train_rows: int
    test_rows: int
    model: float | None
    baseline: float | None


def assign_split(key: Column) -> Column:
    """Assign 3/16 of keys to the test set by MD5 hash, so the split is stable across runs."""
    return when(md5(key).rlike("^[012]"), "test").otherwise("train")


def build_hashing_stage(
    train_df: DataFrame, num_features: int | None = None
) -> tuple[HashingTF, float]:
    """Return a stage that hashes ``terms`` to ``features``, and its load factor on ``train_df``.

    No term is dropped. By default ``num_features`` scales with the vocabulary, so at most one term
    in sixteen collides. A fixed value bounds the model size at the cost of more hash collisions.
    """
    vocab_size = train_df.select(explode("terms")).distinct().count()
    vector_size = num_features or max(
        1 << (vocab_size * _FEATURES_PER_TERM).bit_length(), _MIN_FEATURES
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=vector_size
    )
    return hashing_tf, min(1.0, vocab_size / vector_size)


def publish_model(
    warehouse: Warehouse, name: str, model: PipelineModel, report: EvaluationReport
) -> None:
    """Save ``model`` to a new folder, then write its report to make it the current version."""
    path = f"models/{name}/{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{path}")
    columns = (
        lit(value).alias(key)
        for key, value in {"path": path, **report._asdict()}.items()
    )
    warehouse[f"model_reports/{name}"].replace(
        warehouse.spark.range(1).select(*columns)
    )
    log.info("%s model: %s", name, report)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model published under ``name``."""
    report = warehouse[f"model_reports/{name}"].read().first()
    if report is None:
        raise FileNotFoundError(
            f"No {name} model has been trained in {warehouse.root}."
        )
    return PipelineModel.load(f"{warehouse.root}/{report['path']}")
