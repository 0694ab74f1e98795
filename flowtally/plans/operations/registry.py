"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtally.plans.invoices import (
    backfill,
    current,
    flatten,
    intake,
    item_prices,
    revenue,
)
from flowtally.plans.invoices.drift import start_field_usage
from flowtally.plans.invoices.evolution import read_growing_table, start_growing_table
from flowtally.plans.invoices.files import (
    InvoiceFolder,
    start_inferred_load,
    stream_invoice_files,
)
from flowtally.plans.invoices.messages import start_avro_item_totals, start_avro_items
from flowtally.plans.invoices.price_alerts import start_price_alerts
from flowtally.plans.invoices.records import read_item_files
from flowtally.plans.loyalty import activity, balances, notifications
from flowtally.plans.operations import quarantine, redrive, splitting
from flowtally.plans.prices import loading, spread
from flowtally.plans.prices.records import stream_price_files
from flowtally.plans.trades import (
    lateness,
    market,
    positions,
    round_trips,
    sessions,
    totals,
)
from flowtally.plans.trades.records import start_trade_table
from flowtally.plans.words import counts, trends
from flowtally.schemas import TEXT_LINE_SCHEMA
from flowtally.sources.tables import stream_parquet
from flowtally.sources.text import stream_lines
from flowtally.sources.topics import open_topic, stream_topic
from flowtally.streaming.sinks import CONSOLE
from flowtally.streaming.tables import read_output

FOLDER = "folder"
KAFKA = "kafka"

_FOLDER_OR_CONSOLE_SINKS = (FOLDER, CONSOLE)
_ALL_SINKS = (FOLDER, CONSOLE, KAFKA)


class Job(NamedTuple):
    """A job's start function, supported sink types, and readers for its source and main result.

    ``read(spark, source, ...)`` returns the input passed to ``start(input, output, spec, ...)``.
    """

    start: Callable[..., StreamingQuery]
    outputs: tuple[str, ...] = (FOLDER,)
    read: Callable[..., Any] = stream_topic
    result: Callable[[SparkSession, str], DataFrame] = read_output


def _table(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Return a reader for ``<output>/<name>``, for jobs that write multiple tables."""
    return lambda spark, output: read_output(spark, f"{output}/{name}")


JOBS = {
    "invoice_files_flatten": Job(
        flatten.start_flatten,
        _FOLDER_OR_CONSOLE_SINKS,
        stream_invoice_files,
        read_item_files,
    ),
    "invoice_topic_flatten": Job(
        flatten.start_topic_flatten, _FOLDER_OR_CONSOLE_SINKS, result=read_item_files
    ),
    "invoice_inferred_load": Job(start_inferred_load, read=InvoiceFolder),
    "invoice_table_evolution": Job(start_growing_table, result=read_growing_table),
    "shared_topic_split": Job(
        splitting.start_topic_split, result=_table("notifications")
    ),
    "invoice_items_avro": Job(start_avro_items, _ALL_SINKS),
    "avro_item_totals": Job(start_avro_item_totals, _FOLDER_OR_CONSOLE_SINKS),
    "invoice_decode": Job(intake.start_invoice_table, _FOLDER_OR_CONSOLE_SINKS),
    "invoice_stream_dedup": Job(intake.start_dedup),
    "invoice_fanout": Job(intake.start_fanout, result=_table("items")),
    "invoice_latest_upsert": Job(
        current.start_current_invoices, result=_table("invoices")
    ),
    "invoice_backfill": Job(
        backfill.start_backfill, read=open_topic, result=_table("items")
    ),
    "invoice_screening": Job(
        quarantine.start_invoice_screening, result=_table("quarantine")
    ),
    "invoice_field_drift": Job(start_field_usage, _FOLDER_OR_CONSOLE_SINKS),
    "store_window_revenue": Job(revenue.start_window_revenue, _FOLDER_OR_CONSOLE_SINKS),
    "item_price_spread": Job(item_prices.start_item_spread),
    "item_price_alerts": Job(start_price_alerts, result=_table("alerts")),
    "loyalty_notifications": Job(notifications.start_notifications, _ALL_SINKS),
    "loyalty_balances": Job(balances.start_loyalty_balances, result=_table("balances")),
    "active_card_sketches": Job(activity.start_card_sketches),
    "trade_decode": Job(start_trade_table, _FOLDER_OR_CONSOLE_SINKS),
    "trade_screening": Job(
        quarantine.start_trade_screening, result=_table("quarantine")
    ),
    "trade_redrive": Job(redrive.start_redrive, _ALL_SINKS),
    "trade_window_totals": Job(totals.start_window_totals, _FOLDER_OR_CONSOLE_SINKS),
    "trade_sliding_totals": Job(totals.start_sliding_totals, result=_table("windows")),
    "trade_total_messages": Job(totals.start_total_messages, _ALL_SINKS),
    "trade_window_rollup": Job(totals.start_window_rollup, result=_table("periods")),
    "trade_closed_windows": Job(
        lateness.start_closed_windows,
        _FOLDER_OR_CONSOLE_SINKS,
        result=lateness.read_closed_windows,
    ),
    "trade_running_net": Job(positions.start_running_net, _FOLDER_OR_CONSOLE_SINKS),
    "trade_round_trips": Job(round_trips.start_round_trips, result=_table("matches")),
    "approx_trade_quantiles": Job(
        market.start_size_quantiles, _FOLDER_OR_CONSOLE_SINKS
    ),
    "broker_running_net": Job(
        positions.start_broker_positions, result=_table("windows")
    ),
    "broker_position_alerts": Job(
        positions.start_position_alerts, result=_table("positions")
    ),
    "broker_sessions": Job(sessions.start_broker_sessions),
    "yearly_price_spread": Job(
        spread.start_yearly_spread, _FOLDER_OR_CONSOLE_SINKS, stream_price_files
    ),
    "price_intake": Job(loading.start_price_intake, read=stream_price_files),
    "stream_word_count": Job(
        counts.start_word_count, _FOLDER_OR_CONSOLE_SINKS, stream_lines
    ),
    "word_count_table": Job(
        counts.start_word_table, _FOLDER_OR_CONSOLE_SINKS, stream_lines
    ),
    "word_count_leaderboard": Job(counts.start_leaderboard, read=stream_lines),
    "approx_frequent_words": Job(
        trends.start_frequent_words, _FOLDER_OR_CONSOLE_SINKS, stream_lines
    ),
    "daily_word_counts": Job(
        trends.start_daily_word_counts,
        _FOLDER_OR_CONSOLE_SINKS,
        partial(stream_parquet, schema=TEXT_LINE_SCHEMA),
    ),
}
