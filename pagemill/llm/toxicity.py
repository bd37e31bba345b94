"""Score toxicity by compression distance.

Each window of a text is compressed with a toxic and a non-toxic zstandard dictionary. The
difference in compressed size (the gain) is binned and weighted by its log-likelihood ratio. A text
is scored by its highest-scoring contiguous run of windows, so a single toxic passage in a long text
is detected while scattered chance matches do not accumulate. The weights and the final probability
are calibrated out of fold, on labelled texts held out from dictionary training.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from pagemill.llm.arrays import Lists
from pagemill.llm.dictionaries import (
    Dictionaries,
    train_dictionaries,
    compute_window_gains,
)
from pagemill.llm.documents import (
    apply_text_udf,
    text_column,
    with_struct_fields,
    exclude_rows,
)
from pagemill.llm.jaccard_join import jaccard_join
from pagemill.scratch import materialize, materialize_with_cleanup, scratch_scope

_NUM_FOLDS = 3
# Compression gains are clipped to this many bytes.
_MAX_GAIN = 6
_MAX_EVIDENCE = 100.0
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Compression ``dictionaries``, gain bin ``weights`` and logistic calibration parameters."""

    dictionaries: Dictionaries
    weights: list[float]
    intercept: float
    slope: float

    def score(self, docs: DataFrame, *, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 or 0.

        Null and empty texts have no evidence and get the lowest score. Rows are scored
        independently, so duplicates are preserved. Existing columns with these names are replaced.
        """
        gain_bins = apply_text_udf(
            partial(_compute_gain_bins, dictionaries=self.dictionaries),
            "grades ARRAY<BYTE>",
        )
        evidence = _evidence_score(gain_bins["grades"], self.weights)
        score = 1 / (1 + exp(-self.intercept - self.slope * evidence))
        scored = with_struct_fields(docs, struct(F.round(score, 9).alias("score")))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(examples: DataFrame) -> ToxicityModel:
    """Train on the full ``text`` of every row whose ``toxic`` label is 1 or 0, without sampling.

    Exact and near duplicates with the same label count as one example so they cannot dominate
    training. Rows with a null text or label are ignored. Unless both classes are present, the model
    scores every text with the smoothed fraction of toxic examples, or 0.5 if there are no examples.
    """
    with scratch_scope(examples.sparkSession):
        train_df = materialize_with_cleanup(
            examples.sparkSession, partial(_deduplicate_examples, examples)
        )
        *fold_dictionaries, final_dictionaries = train_dictionaries(
            train_df, _NUM_FOLDS
        )
        compute_bins = partial(_compute_gain_bins_by_fold, trials=fold_dictionaries)
        gain_bins = apply_text_udf(compute_bins, "grades ARRAY<BYTE>", col("fold"))
        binned_df = materialize(
            train_df.select("toxic", gain_bins["grades"].alias("grades"))
        )
        weights = _fit_bin_weights(binned_df)
        evidence = F.round(_evidence_score(col("grades"), weights), 2)
        histogram = (
            binned_df.groupBy(evidence, col("toxic").cast("int")).count().collect()
        )
    return ToxicityModel(
        final_dictionaries,
        weights,
        *_fit_logistic(np.array(sorted(histogram)).reshape(-1, 3))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one ``text`` per near-duplicate cluster and label, and assign it a ``fold``."""
    # Use the label as the document id so that the row key identifies a (label, text) pair.
    label = col("toxic").cast("boolean").cast("long").alias("doc_id")
    labelled_df = materialize(examples.select(label, text_column()).dropna())
    linked_df = jaccard_join(labelled_df, count_links=False).where("is_linked")
    retained_keys = linked_df.groupBy("representative", "doc_id").agg(
        F.min("row_key").alias("row_key")
    )
    duplicate_keys = (
        linked_df.select("row_key").distinct().join(retained_keys, "row_key", "anti")
    )
    deduped_df = (
        exclude_rows(labelled_df, duplicate_keys)
        .selectExpr("boolean(doc_id) AS toxic", "text")
        .distinct()
    )
    return deduped_df.withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))


def _compute_gain_bins(texts: pa.Array, dictionaries: Dictionaries) -> list[pa.Array]:
    """Return each window's compression gain, clipped to a bin from 0 to ``_MAX_GAIN``.

    The toxic dictionary contains the whole non-toxic one. It compresses worse only when the
    compressor takes a short match and misses a longer one, so negative gains are treated as zero.
    """
    gains = compute_window_gains(texts, dictionaries)
    gain_bins = gains.values.clip(0, _MAX_GAIN)
    return [Lists(gain_bins.astype(np.int8), gains.bounds).to_arrow()]


def _compute_gain_bins_by_fold(
    texts: pa.Array, folds: pa.Array, trials: list[Dictionaries]
) -> list[pa.Array]:
    fold_indices = [
        np.flatnonzero(folds.to_numpy() == fold) for fold in range(len(trials))
    ]
    fold_bins = [
        _compute_gain_bins(texts.take(indices), dictionaries)[0]
        for indices, dictionaries in zip(fold_indices, trials)
    ]
    return [pa.concat_arrays(fold_bins).take(np.argsort(np.concatenate(fold_indices)))]


def _fit_bin_weights(binned_df: DataFrame) -> list[float]:
    """Return the log-likelihood ratio of each gain bin in toxic versus non-toxic windows.

    Adjacent violators are pooled (isotonic regression) so that weights never decrease with gain.
    """
    counts = np.zeros((2, _MAX_GAIN + 1))
    windows = binned_df.select(
        col("toxic").cast("int"), explode("grades").alias("grade")
    )
    for toxic, gain_bin, count in windows.groupBy("toxic", "grade").count().collect():
        counts[toxic, gain_bin] = count
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth with one pseudo-count per bin, split by class size, so that unseen bins are neutral.
    pools = []
    for non_toxic, toxic in (counts / totals + 1 / totals.sum()).T:
        pools.append(np.array([non_toxic, toxic, 1]))
        while (
            len(pools) > 1 and pools[-1][1] / pools[-1][0] < pools[-2][1] / pools[-2][0]
        ):
            pools.append(pools.pop() + pools.pop())
    non_toxic, toxic, pool_sizes = np.transpose(pools)
    weights = np.repeat(np.log(toxic / non_toxic), pool_sizes.astype(int))
    weights[0] = min(weights[0], 0.0)
    return weights.tolist()


def _evidence_score(gain_bins: Column, weights: list[float]) -> Column:
    """Return the square root of the capped maximum subarray sum of the window weights.

    The square root compensates for overlapping windows counting the same evidence repeatedly.
    """

    def build_state(current_sum: Column, max_sum: Column) -> Column:
        return struct(
            current_sum.alias("run"), greatest(current_sum, max_sum).alias("best")
        )

    def update_state(acc: Column, gain_bin: Column) -> Column:
        return build_state(
            greatest(acc.run + lit(weights)[gain_bin], lit(0.0)), acc.best
        )

    max_sum = aggregate(gain_bins, build_state(lit(0.0), lit(0.0)), update_state)[
        "best"
    ]
    return sqrt(least(max_sum, lit(_MAX_EVIDENCE)))


def _fit_logistic(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method on (evidence, label, count) rows."""
    evidence, labels, counts = histogram.T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.stack([np.ones_like(evidence), evidence], axis=1)
    prior = np.array([np.log((positives + 1) / (negatives + 1)), 0.0])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + _RIDGE_PENALTY / 2 * np.sum((coefs - prior) ** 2)

    coefs, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - targets)) + _RIDGE_PENALTY * (
            coefs - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) >= loss(coefs) and np.abs(step).max() > 1e-9:
            step /= 2
        coefs = coefs - step
    return float(coefs[0]), max(float(coefs[1]), 0.0)
