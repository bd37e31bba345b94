"""Match keywords against texts using an n-gram index instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    regexp_extract_all,
    when,
)

from pagemill.operators.latest import earliest_per_key
from pagemill.operators.skew import many_to_many_join, skew_join
from pagemill.scratch import materialize_and_measure

_NGRAM_LENGTHS = (1, 2, 4, 8, 16)


def find_substring_matches(keywords: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` whose ``text`` contains a ``keyword``, once per keyword matched.

    A text that contains a keyword also contains all of its n-grams. Each keyword is therefore
    indexed by a single n-gram, the one it shares with the fewest other keywords. The n-grams of
    each text are equi-joined to this index, and only the resulting candidates get a full substring
    check. The result is exact. ``texts`` is scanned several times, so it should be materialized.
    """
    keyword_length = F.length("keyword")
    ngram_length = coalesce(
        *(when(keyword_length >= n, n) for n in reversed(_NGRAM_LENGTHS)), lit(0)
    )
    keyword_ngrams = (
        keywords.select("keyword")
        .distinct()
        .withColumn("gram", explode(_distinct_ngrams(col("keyword"), ngram_length)))
    )
    with_counts = skew_join(
        keyword_ngrams,
        keyword_ngrams.groupBy("gram").count(),
        ["gram"],
        spread_by="keyword",
    )
    index, indexed_lengths = materialize_and_measure(
        earliest_per_key(with_counts, ["keyword"], ["count", "gram"]).drop("count"),
        collect_set(F.length("gram")),
    )
    text_ngrams = concat(
        *(_distinct_ngrams(col("text"), lit(n)) for n in indexed_lengths or [0])
    )
    candidates = many_to_many_join(
        texts.withColumn("gram", explode(text_ngrams)),
        index,
        ["gram"],
        spread_by=("text", "keyword"),
    )
    return candidates.where(col("text").contains(col("keyword"))).drop("gram")


def _distinct_ngrams(text: Column, length: Column) -> Column:
    """Extract the distinct character n-grams of the given length in one pass over the text."""
    return array_distinct(
        regexp_extract_all(text, format_string("(?s)(?=(.{%d}))", length), 1)
    )
