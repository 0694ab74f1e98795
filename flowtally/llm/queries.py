"""Queries that run each corpus operator, with production settings, on a data directory's tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    element_at,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    transform,
)

from flowtally.llm.decontamination import benchmark_matches
from flowtally.llm.domains import DomainModel, fit_domain_model
from flowtally.llm.extraction import extract_main_text
from flowtally.llm.language import LanguageModel, fit_language_model, identify_languages
from flowtally.llm.mixing import (
    MixtureTargets,
    fit_mixture,
    tempered_weights,
    with_copy_counts,
)
from flowtally.llm.near_duplicates import duplicate_classes
from flowtally.llm.personal_data import DETECTORS, find_personal_data
from flowtally.llm.quality import score_quality
from flowtally.llm.repeats import remove_repeats
from flowtally.llm.tables import read_corpus_table
from flowtally.llm.tokens import Vocabulary, count_tokens
from flowtally.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    generate_seed_labels,
)
from flowtally.operators.joins import with_join_hint

# Weight sources equally, and languages by the square root of their share to upsample rare ones.
MIXING_TARGETS = MixtureTargets(
    domains=tempered_weights(0.5), sources=tempered_weights(0.0), max_rate=8
)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
VOCABULARY_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and minimum edit distance.

    Rows with the same ID, or with a null ID, are evaluated as one group.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy(col("doc_id").alias("quoting")).agg(
        count("*").alias("n"), F.min("edits").alias("edits")
    )
    return docs.join(
        match_stats, col("doc_id").eqNullSafe(col("quoting")), "left"
    ).select(
        "doc_id",
        isnotnull("n").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        col("edits").alias("fewest_edits"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cluster of exact and near duplicates with its minimum ID; flag that one as kept."""
    clusters = duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the 25% held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that balance sources and languages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_domain_model(docs, read_corpus_table(spark, data_dir, "labels"))
    rates = with_copy_counts(fit_mixture(docs, model, MIXING_TARGETS).rates)
    top_domain_index = array_position("posterior", array_max("posterior")).cast("int")
    return rates.select(
        "doc_id",
        "source",
        "n_tokens",
        element_at(lit(list(model.domains)), top_domain_index).alias("domain"),
        array_max("posterior").alias("membership"),
        "rate",
        "copies",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and use weighted rule votes to decide if it is kept."""
    scored_df = score_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "shared_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, and hash the remaining bytes."""
    deduplicated_df = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a hash for the unambiguous PII types."""
    base_kinds = [detector.kind for detector in DETECTORS if detector.always]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model fit on the seed labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, fit_url_model(generate_seed_labels(pages, URL_RULES)), URL_RULES
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's subword tokens. The default vocabulary is read from ``TOKENIZER_DIR``."""
    loaded_vocab = Vocabulary.load(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), loaded_vocab
    )
    return counts_df.select("doc_id", "n_tokens", "n_unknown")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return fit_language_model(docs.filter(~_is_held_out()))


def train_domain_model(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Train a domain model on documents labelled as high quality, using language as the domain."""
    high_quality_ids = with_join_hint(labels.filter("quality = 1").select("doc_id"))
    training_docs = docs.join(high_quality_ids, "doc_id", "left_semi")
    return fit_domain_model(training_docs.select("text", col("lang").alias("domain")))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
