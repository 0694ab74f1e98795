"""Five-stage pipeline that turns raw documents into a training mixture.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
Handling of nulls, duplicate rows and empty tables is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowtally.llm.decontamination import drop_contaminated
from flowtally.llm.language import filter_by_language_score
from flowtally.llm.mixing import fit_mixture, resample
from flowtally.llm.near_duplicates import drop_near_duplicates
from flowtally.llm.personal_data import mask_personal_data
from flowtally.llm.queries import (
    MIXING_TARGETS,
    train_domain_model,
    train_language_model,
)
from flowtally.llm.tables import job_steps, read_corpus_table
from flowtally.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and secrets, then recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source and language weights."""
    model = train_domain_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return resample(docs, fit_mixture(docs, model, MIXING_TARGETS))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", mask_private_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with job_steps(spark, "corpus-stages") as materialize_step:
        for _, stage in upstream_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-mixture")
