"""From crawled documents to training tokens: ``corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the output of the previous stage and materializes its result as Parquet, so an
executor failure recomputes at most part of one stage. All stages but the last preserve the input
columns. Null or empty texts pass every filter and produce no tokens, and very long texts are
scored, rewritten and tokenized without truncation. Null ids are preserved, and empty input produces
empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from pagemill.llm import jobs
from pagemill.llm.decontamination import find_contamination
from pagemill.llm.documents import use_small_batches, exclude_rows
from pagemill.llm.jaccard_join import jaccard_join, keep_representatives
from pagemill.llm.surrogates import replace_personal_data
from pagemill.scratch import materialize_with_cleanup
from pagemill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    use_small_batches(spark)
    scored_df = jobs.toxicity_model(spark, sf_dir).score(_wrap_rows(docs))
    return scored_df.where("predicted = 0").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical documents, keeping one row with the smallest id per group.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    use_small_batches(spark)
    groups_df = jaccard_join(docs, shingle_words=5, threshold=0.8, count_links=False)
    return keep_representatives(docs, groups_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with an item in the ``benchmark`` table."""
    use_small_batches(spark)
    contamination_df = find_contamination(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return exclude_rows(docs, contamination_df.where("n_hit > 0"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in ``text``, and update ``n_chars`` where it changed."""
    use_small_batches(spark)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("replaced") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    pseudonymized_df = replace_personal_data(
        _wrap_rows(docs), jobs.get_surrogate_key(docs)
    )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and of the decoded text."""
    use_small_batches(spark)
    return jobs.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", pseudonymize),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
