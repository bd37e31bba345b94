"""Language identification with character n-gram language models.

One Kneser-Ney model is trained per language on all of its training texts, and the language with
the lowest cross-entropy per symbol is predicted. Calibration models are trained with a 10% holdout,
which is used to calibrate the confidence score and the entropy threshold for rejecting outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    exp,
    get,
    least,
    lit,
    log,
    median,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from pagemill.functions.binding import let
from pagemill.llm import kneser_ney
from pagemill.llm.documents import text_column
from pagemill.scratch import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_INVERSE_TEMPERATURES = [2.0 ** (n / 2) for n in range(-10, 5)]
# Sampling noise averages out up to about this length. Beyond it, topic and style dominate.
_MIN_RELIABLE_SYMBOLS = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    """Model ``weights``, indexed by position in ``languages``, and their calibration parameters.

    ``typical`` is the median entropy per language, and ``max_excess`` is the rejection threshold
    for entropy above that median. ``sharpness`` is the inverse temperature that converts entropy
    differences to log odds.
    """

    languages: list[str]
    weights: DataFrame
    typical: list[float | None]
    max_excess: float | None
    sharpness: float

    def identify(
        self, docs: DataFrame, *, slice_entries: int = kneser_ney.DEFAULT_SLICE_ENTRIES
    ) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, ``entropy`` in bits, and ``rejected``.

        ``rejected`` is true if the text is an outlier or its score is at most 0.5; ``lang_pred``
        still holds the closest language. The prediction is ``und`` with score 0 only if the text is
        null or has no letters, or if no languages were trained. Ties are broken by language name.
        Rows are processed independently. Existing columns with these names are overwritten, as are
        ``n_symbols`` and ``bits``.
        """
        scored_df = kneser_ney.with_code_lengths(
            docs, self.weights, len(self.languages), slice_entries
        )
        best_index = when(
            col("n_symbols") > 0, array_position("bits", array_min("bits")) - 1
        )
        score = coalesce(exp(-_log_loss(best_index, self.sharpness)), lit(0.0))
        is_outlier = _excess_entropy(best_index, self.typical) > lit(self.max_excess)
        best_language = get(lit(self.languages).cast("array<string>"), best_index)
        return scored_df.withColumns(
            {
                "lang_pred": coalesce(best_language, lit(UNDETERMINED)),
                "score": F.round(score, 9),
                "entropy": F.round(_entropy(best_index), 9),
                "rejected": (score <= 0.5) | coalesce(is_outlier, lit(False)),
            }
        )


def train_language_identifier(
    docs: DataFrame, *, reject_rate: float = 0.01
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of every row with a non-null ``lang``.

    About ``reject_rate`` of the texts in the trained languages will be rejected as outliers. Texts
    without letters are ignored. If there are too few texts for a holdout set, outlier rejection is
    disabled.
    """
    labeled_df = docs.select(col("lang").cast("string"), text_column()).dropna()
    labeled_df = labeled_df.withColumn(
        "aside", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    counts = materialize(kneser_ney.count_ngrams(labeled_df, ["lang", "aside"]))
    languages = sorted(counts.agg(collect_set("lang")).first()[0])
    num_languages = len(languages)
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1

    # Offset the calibration model IDs past the final ones so that a single job estimates both.
    final_counts = counts.groupBy(lang_index.alias("model"), "gram").agg(
        F.sum("count").alias("count")
    )
    calibration_counts = counts.where("NOT aside").select(
        lang_index + num_languages, "gram", "count"
    )
    weights = materialize(kneser_ney.estimate(final_counts.union(calibration_counts)))
    is_final = col("model") < num_languages
    calibration_weights = weights.where(~is_final).withColumn(
        "model", col("model") - num_languages
    )

    holdout_df = materialize(
        kneser_ney.with_code_lengths(
            labeled_df.where("aside"), calibration_weights, num_languages
        )
        .where("n_symbols > 0")
        .select(lang_index.alias("own"), "n_symbols", "bits")
    )
    calibration = _calibrate(holdout_df, num_languages, reject_rate)
    return LanguageIdentifier(languages, weights.where(is_final), *calibration)


def _calibrate(
    holdout_df: DataFrame, num_languages: int, reject_rate: float
) -> tuple[list[float | None], float | None, float]:
    label = col("own")
    # Round to keep the aggregation state of exact percentiles small regardless of row count.
    medians = dict(
        holdout_df.groupBy(label).agg(median(F.round(_entropy(label), 2))).collect()
    )
    median_entropies = [medians.get(lang_index) for lang_index in range(num_languages)]
    max_excess, *losses = holdout_df.agg(
        percentile(
            ceil(_excess_entropy(label, median_entropies), 1).cast("double"),
            1 - reject_rate,
        ),
        *(
            F.round(avg(_log_loss(label, inverse_temp)), 4)
            for inverse_temp in _INVERSE_TEMPERATURES
        ),
    ).first()
    return (
        median_entropies,
        max_excess,
        min(zip(losses, _INVERSE_TEMPERATURES))[1] if medians else 1.0,
    )


def _entropy(lang_index: Column) -> Column:
    return try_divide(get("bits", lang_index), "n_symbols")


def _excess_entropy(lang_index: Column, median_entropies: list[float | None]) -> Column:
    """Return the entropy above the language's median, down-weighted for short texts."""
    excess = _entropy(lang_index) - get(
        lit(median_entropies).cast("array<double>"), lang_index
    )
    return excess * sqrt(least("n_symbols", lit(_MIN_RELIABLE_SYMBOLS)))


def _log_loss(lang_index: Column, inverse_temp: float) -> Column:
    """Return a language's negative log probability. Logits scale with the square root of length."""
    scale = try_divide(lit(inverse_temp), sqrt("n_symbols"))

    def compute_loss(min_bits: Column) -> Column:
        sum_exp = aggregate(
            "bits", lit(0.0), lambda acc, bits: acc + exp((min_bits - bits) * scale)
        )
        return (get("bits", lang_index) - min_bits) * scale + log(sum_exp)

    return let(array_min("bits"), compute_loss)
