"""Batch task registry. Each task reads ``source`` and writes tables or a topic to ``output``."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowtally.paths import SharedPath
from flowtally.plans.invoices.audit import validate_invoices
from flowtally.plans.invoices.compaction import CompactedItems
from flowtally.plans.invoices.messages import publish_invoices
from flowtally.plans.loyalty.propensity import score_cards
from flowtally.plans.loyalty.recommendations import build_recommendations
from flowtally.plans.loyalty.segments import segment_cards
from flowtally.plans.operations.restore import restore_window_totals
from flowtally.plans.prices.loading import PriceHistory, load_price_files
from flowtally.plans.prices.records import archive_price_files
from flowtally.sources.tables import is_archive
from flowtally.sources.topics import open_topic
from flowtally.streaming.tables import SnapshotTable
from flowtally.workspace import scratch_tables


def compact_items(spark: SparkSession, source: str, output: str) -> None:
    """Compact the JSON files written by a flatten job since the last compaction."""
    CompactedItems(spark, output).compact(source)


def validate(spark: SparkSession, source: str, output: str) -> None:
    """Split a Parquet table of invoices into valid and quarantined records."""
    validate_invoices(spark.read.parquet(source), output)


def publish(spark: SparkSession, source: str, output: str) -> None:
    """Publish a Parquet table of invoices to a topic."""
    publish_invoices(spark.read.parquet(source), open_topic(spark, output))


def merge_prices(spark: SparkSession, source: str, output: str, history: str) -> None:
    """Merge a folder of price files, or its archive, into a table seeded from ``history``."""
    table = PriceHistory(spark, output)
    table.fill(spark.read.parquet(history))
    if is_archive(source):
        table.merge(spark.read.parquet(source))
        return
    with scratch_tables(spark, "price-lines") as materializer:
        table.merge(archive_price_files(spark, source, materializer))


def segment(spark: SparkSession, source: str, output: str) -> None:
    """Assign cards to segments. The first run trains the model and later runs reuse it."""
    _apply_model(spark, source, output, segment_cards)


def score(spark: SparkSession, source: str, output: str) -> None:
    """Score cards for PRIME propensity. The first run trains the model and later runs reuse it."""
    _apply_model(spark, source, output, score_cards)


def suggest_items(spark: SparkSession, source: str, output: str, cutoff: date) -> None:
    """Recommend items for each card based on its purchases before the ``cutoff`` date."""
    build_recommendations(spark.read.parquet(source), output, cutoff)


TASKS = {
    "invoice_items_compaction": compact_items,
    "invoice_validation": validate,
    "invoice_publish": publish,
    "price_csv_load": load_price_files,
    "price_history_merge": merge_prices,
    "window_totals_restore": restore_window_totals,
    "customer_segments": segment,
    "prime_propensity": score,
    "item_recommendations": suggest_items,
}


def _apply_model(
    spark: SparkSession,
    source: str,
    output: str,
    model_fn: Callable[[DataFrame, SharedPath], DataFrame],
) -> None:
    cards = model_fn(
        spark.read.parquet(source), SharedPath(spark, output) / "model.json"
    )
    SnapshotTable(spark, f"{output}/cards").replace(cards)
