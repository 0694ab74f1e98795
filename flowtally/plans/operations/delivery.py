"""Fault-tolerant, at-least-once message delivery between topics."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    json_tuple,
    lit,
    sha2,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import week_start
from flowtally.operators.codec import decode_avro
from flowtally.plans.invoices.messages import start_avro_items
from flowtally.plans.invoices.records import (
    FLAT_ITEM_SCHEMA,
    decode_invoices,
    explode_item_fields,
)
from flowtally.plans.loyalty.notifications import (
    POINTS_INPUT_COLUMNS,
    parse_notification,
    start_notifications,
)
from flowtally.plans.trades.records import timed_trades
from flowtally.plans.trades.totals import start_total_messages, compute_window_totals
from flowtally.sources.tables import read_for_parsing
from flowtally.sources.topics import FolderTopic, Topic
from flowtally.streaming.replay import PeriodFeed
from flowtally.streaming.spec import UNTIL_DRAINED, NO_DELAY, StreamSpec
from flowtally.streaming.supervisor import supervise
from flowtally.workspace import new_workspace

_ITEM_AUDIT_COLUMNS = ("item_code", "item_qty", "total_value")
_WINDOW_AUDIT_COLUMNS = ("buy", "sell", "trades")


class DeliveryRoute(NamedTuple):
    """A job that writes to a target topic from the ``source`` topic, and its audit function.

    ``facts`` takes the source and delivered messages and returns the expected and actual rows with
    matching columns. It decodes the delivered messages, so it does not rely on the job's encoder.
    """

    source: str
    start: Callable[[DataFrame, Topic, StreamSpec], StreamingQuery]
    facts: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def _notification_audit_rows(
    source: DataFrame, sent: DataFrame
) -> tuple[DataFrame, DataFrame]:
    fields = parse_notification(col("msg_value"))
    expected = decode_invoices(source, POINTS_INPUT_COLUMNS).select(
        *POINTS_INPUT_COLUMNS
    )
    return expected, sent.select(
        "msg_key", fields["CustomerCardNo"], fields["TotalAmount"]
    )


def _item_audit_rows(source: DataFrame, sent: DataFrame) -> tuple[DataFrame, DataFrame]:
    invoices = decode_invoices(source, ["invoice_number", "invoice_line_items"])
    expected = explode_item_fields(
        invoices, _ITEM_AUDIT_COLUMNS, keep=["invoice_number"]
    )
    return expected, decode_avro(sent, "msg_value", FLAT_ITEM_SCHEMA).select(
        "msg_key", *_ITEM_AUDIT_COLUMNS
    )


def _window_audit_rows(
    source: DataFrame, sent: DataFrame
) -> tuple[DataFrame, DataFrame]:
    expected = compute_window_totals(timed_trades(source)).select(
        "window_start", *_WINDOW_AUDIT_COLUMNS
    )
    values = json_tuple(col("msg_value").cast("string"), *_WINDOW_AUDIT_COLUMNS)
    return expected, sent.select("msg_key", values)


# Delivery routes, keyed by target topic name.
ROUTES = {
    "notifications": DeliveryRoute(
        "invoices", start_notifications, _notification_audit_rows
    ),
    "invoice_items": DeliveryRoute("invoices", start_avro_items, _item_audit_rows),
    "trade_totals": DeliveryRoute("trades", start_total_messages, _window_audit_rows),
}


@dataclass(frozen=True)
class FaultInjectingTopic(FolderTopic):
    """A topic that writes its first batch and then raises, simulating a lost acknowledgement.

    Like a Kafka broker, it does not deduplicate retries by batch ID.
    """

    has_failed: threading.Event = field(default_factory=threading.Event)

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        super().send(messages)
        if not self.has_failed.is_set():
            self.has_failed.set()
            raise ConnectionError(
                f"drill: {self.location} does not acknowledge batch {batch_id}"
            )


def run_delivery_routes(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    checkpoint_root: str,
    *,
    trigger: str = NO_DELAY,
    batch_limit: int | None = None,
    restarts: int = 10,
    pause_seconds: float = 5.0,
    stop: threading.Event | None = None,
) -> dict[str, int]:
    """Run the ``ROUTES`` whose target is in ``topics``, and return each route's restart count.

    A batch is committed only after the target topic acknowledges it, and a failed route resumes
    from the first uncommitted batch. Messages may therefore be duplicated but are never lost.
    """

    def start_route(target: str) -> StreamingQuery:
        route = ROUTES[target]
        spec = StreamSpec(f"deliver_{target}", f"{checkpoint_root}/{target}", trigger)
        messages = topics[route.source].stream(batch_limit=batch_limit)
        return route.start(messages, topics[target], spec)

    starters = {
        target: partial(start_route, target) for target in ROUTES if target in topics
    }
    return supervise(
        spark, starters, restarts=restarts, pause_seconds=pause_seconds, stop=stop
    )


def audit_delivery(topics: Mapping[str, Topic]) -> DataFrame:
    """Reconcile each target topic against the messages expected from its entire source topic.

    ``surplus_messages`` counts duplicate deliveries and window totals superseded by later updates.
    """

    def build_audit_rows(target: str) -> DataFrame:
        route = ROUTES[target]
        source = topics[route.source].read()
        sent = topics[target].read()
        expected, delivered = map(_hash_rows, route.facts(source, sent))
        combined = expected.withColumn("is_due", lit(1)).union(
            delivered.withColumn("is_due", lit(0))
        )
        return combined.withColumn("topic", lit(target))

    expected_count = col("due")
    delivered_count = col("delivered")
    return (
        reduce(
            DataFrame.union,
            [build_audit_rows(target) for target in ROUTES if target in topics],
        )
        .groupBy("topic", "digest")
        .agg(F.sum("is_due").alias("due"), F.sum(1 - col("is_due")).alias("delivered"))
        .groupBy("topic")
        .agg(
            F.sum(expected_count).alias("due_messages"),
            F.sum(delivered_count).alias("delivered_messages"),
            F.sum(greatest(expected_count - delivered_count, lit(0))).alias(
                "missing_messages"
            ),
            F.sum(greatest(delivered_count - expected_count, lit(0))).alias(
                "surplus_messages"
            ),
        )
    )


def live_topic_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived topics week by week to targets that each fail once, then audit the delivery."""
    workspace = new_workspace(spark, "delivery")
    topics = {
        target: FaultInjectingTopic(spark, str(workspace / target)) for target in ROUTES
    }
    schedules = []
    for source, table in (
        ("invoices", "invoice_messages"),
        ("trades", "trade_messages"),
    ):
        messages = read_for_parsing(spark, data_dir, table)
        feed = PeriodFeed(messages, week_start(col("msg_time")), workspace / source)
        topics[source] = FolderTopic(spark, str(feed.released))
        schedules.append(feed.releases())
    checkpoint_root = str(workspace / "checkpoints")
    for _ in zip_longest(*schedules):
        run_delivery_routes(
            spark,
            topics,
            checkpoint_root,
            trigger=UNTIL_DRAINED,
            restarts=1,
            pause_seconds=0,
        )
    return audit_delivery(topics)


def _hash_rows(facts: DataFrame) -> DataFrame:
    column_names = [f"fact_{index}" for index in range(len(facts.columns))]
    string_values = array(*[col(name).cast("string") for name in column_names])
    return facts.toDF(*column_names).select(
        unhex(sha2(to_json(string_values), 256)).alias("digest")
    )
