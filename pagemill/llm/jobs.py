"""Jobs that run the operators on the tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` marks some
of them ``toxic``, and ``benchmark`` holds the ``item_id`` and ``text`` of evaluation items.
``pages`` has a ``page_id`` and a ``url``, and ``embeddings`` a ``vec_id`` and an ``embedding``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    xxhash64,
)

from pagemill.llm.bm25 import build_index, search
from pagemill.llm.bpe import BytePairCodec
from pagemill.llm.decontamination import find_contamination
from pagemill.llm.documents import materialize_lookup, text_column
from pagemill.llm.jaccard_join import jaccard_join
from pagemill.llm.language_id import train_language_identifier
from pagemill.llm.license_scan import build_license_index
from pagemill.llm.license_templates import NAME
from pagemill.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from pagemill.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from pagemill.llm.surrogates import replace_personal_data
from pagemill.llm.toxicity import ToxicityModel, train_toxicity_model
from pagemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_block_list,
    classify_urls,
    read_block_list_urls,
)
from pagemill.llm.warc_derivatives import MAX_PAYLOAD_BYTES, derive_records
from pagemill.llm.warc_records import read_warc, write_warc
from pagemill.llm.whitening import fit_whitening
from pagemill.scratch import materialize

SURROGATE_SECRET_CONF = "spark.pagemill.surrogateSecret"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of ``<data_dir>/<name>.parquet``, or all columns by default."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or ["*"])


def url_report(
    spark: SparkSession,
    data_dir: str,
    *,
    block_list: str | None = None,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
) -> DataFrame:
    """Classify each page's URL using site rules and a URL block list.

    ``block_list`` is the path of text files with one URL per line, by default ``block_list.txt`` in
    the data directory. ``block`` and ``allow`` list sites such as ``example.org/ads/``. The longest
    matching rule takes precedence, and a site in both lists is blocked.
    """
    rules = [Rule.parse(BLOCK, site) for site in block]
    rules += [Rule.parse(ALLOW, site) for site in allow]
    blocked_urls = read_block_list_urls(
        spark, block_list or f"{data_dir}/block_list.txt"
    )
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return classify_urls(pages, build_block_list(blocked_urls), rules)


def convert_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_folder: str | None = None,
    max_payload_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Derive metadata and text records from the ``.warc`` and ``.warc.gz`` files in a directory.

    If ``archive_folder`` is set, the new records are also written there as ``.warc.gz`` files. A
    body that decompresses to more than ``max_payload_bytes`` is reported as ``too_large``.
    """
    records = read_warc(spark, f"{data_dir}/*.{{warc,warc.gz}}")
    derived = derive_records(records, max_payload_bytes=max_payload_bytes)
    if archive_folder:
        derived = materialize(derived)
        write_warc(derived, archive_folder)
    return derived


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` hashes only the spans whose
    kind is in ``SECRET_PATTERNS``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on those that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    predictions = train_language_identifier(docs.where(~_is_held_out())).identify(
        docs.drop("lang")
    )
    return predictions.select(
        "doc_id", _held_out_column(), "lang_pred", "score", "entropy", "rejected"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in each document and report the replaced spans."""
    docs = _read_document_texts(spark, data_dir)
    pseudonymized = replace_personal_data(docs, get_surrogate_key(docs))
    return pseudonymized.withColumn("n_replaced", size("replaced").cast("long"))


def token_report(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens and hash both the token ids and the decoded text."""
    return tokenize_documents(_read_document_texts(spark, data_dir), tokenizer).drop(
        "token_ids"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with benchmark text, and with which items."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _sha256_of_array(sort_array(col("items").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents that are exact duplicates or near-duplicates of each other.

    ``count_links`` adds ``n_links``, at the cost of comparing all pairs within a cluster.
    """
    options = {
        "shingle_words": shingle_words,
        "threshold": threshold,
        "count_links": count_links,
    }
    components = jaccard_join(_read_document_texts(spark, data_dir), **options)
    return components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run a BM25 search for the full text of each document with ``doc_id % query_every == 0``."""
    docs = _read_document_texts(spark, data_dir)
    queries = docs.where(col("doc_id") % query_every == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(build_index(docs), queries, k=k)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels that are not ``held_out``."""
    scored = toxicity_model(spark, data_dir).score(
        _read_document_texts(spark, data_dir)
    )
    return scored.select("doc_id", _held_out_column(), "score", "predicted")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares, with the ``score`` of its best match.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only matches on a licence
    name. ``labels`` also includes licences declared by notices and tags.
    """
    docs = _read_document_texts(spark, data_dir)
    name_matches = F.filter("licenses", lambda match: match.kind == NAME)

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return (
        build_license_index(docs)
        .scan(docs)
        .select(
            "doc_id",
            "n_words",
            size(name_matches).cast("long").alias("n_base"),
            array_min(name_matches["start"]).cast("long").alias("first_word"),
            array_max(name_matches["start"]).cast("long").alias("last_word"),
            format_labels(name_matches).alias("base_labels"),
            format_labels(col("licenses")).alias("labels"),
            coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
        )
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periodic runs of repeated text in each document; see :func:`summarize_runs`."""
    return summarize_runs(_read_document_texts(spark, data_dir))


def collapsed_documents(
    spark: SparkSession, data_dir: str, *, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each periodic run to a single period, returning the text and the ``runs`` found."""
    docs = _read_document_texts(spark, data_dir)
    collapsed = collapse_periodic_runs(
        docs, min_length=min_length, min_repeats=min_repeats
    )
    return collapsed.select("doc_id", col("collapsed").alias("text"), "runs")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = 4
) -> DataFrame:
    """Return each valid embedding's ``whitened`` value on each leading principal component.

    ``n`` is the number of distinct vectors fitted, and ``explained`` is the explained variance
    ratio of the ``component``. ``deviation`` grows with distance from the mean, indicating outliers.
    """
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    model = fit_whitening(embeddings, components=components)
    exploded_components = posexplode_outer("whitened").alias("place", "whitened")
    component_values = model.transform(embeddings).select(
        "vec_id", "deviation", exploded_components
    )
    return component_values.where("place IS NOT NULL").select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), col("place")).alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return the number of periodic runs and the most repeated run for each ``doc_id``.

    ``runs_sha256`` hashes one ``start,length,period`` line per run. ``collapsed_sha256`` hashes the
    words that remain after collapsing, joined by single spaces.
    """
    runs = col("runs")
    run_lines = transform(
        runs, lambda r: format_string("%d,%d,%d\n", r.start, r.length, r.period)
    )
    normalized_text = regexp_replace(
        coalesce("collapsed", lit("")), r"\s{2,}|[\t-\r]", " "
    )
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn("best", most_repeated_run(runs)).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(trim(normalized_text), 256).alias("collapsed_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labelled documents that are not held out. Conflicting labels count as toxic."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(
        ~_is_held_out()
    )
    labels = materialize_lookup(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return train_toxicity_model(
        _read_document_texts(spark, data_dir).join(labels, "doc_id")
    )


def get_surrogate_key(docs: DataFrame) -> bytes:
    """Return ``spark.pagemill.surrogateSecret``, falling back to a digest of all the texts.

    The digest is deterministic and can only be computed from the original corpus. Set a secret if
    surrogates must be consistent across corpora, or if the original corpus is public.
    """
    if secret := docs.sparkSession.conf.get(SURROGATE_SECRET_CONF, None):
        return secret.encode()
    hashes = (
        xxhash64(lit(seed), text_column()).cast("decimal(20)") for seed in range(2)
    )
    return repr(tuple(docs.agg(*map(F.sum, hashes)).first())).encode()


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and hashes of the ids and decoded text.

    ``tokenizer`` is the path of a vocabulary file, by default one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    codec = BytePairCodec(docs.sparkSession, path)
    return codec.encode(docs.select("doc_id", "text"), decode_again=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_array(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def _is_held_out() -> Column:
    """Select a third of the ids as the holdout set for evaluation. Null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _held_out_column() -> Column:
    return coalesce(_is_held_out(), lit(False)).alias("held_out")


def _sha256_of_array(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)
