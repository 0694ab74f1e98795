"""Net positions: cumulative buy amounts minus cumulative sell amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, from_json, row_number, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import week_start
from flowtally.operators.codec import encode_json
from flowtally.operators.running import with_balanced_blocks, with_running_sums
from flowtally.plans.trades.records import BUY, SELL, timed_trades
from flowtally.plans.trades.totals import compute_window_totals
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import (
    LOG_ORDER_COLUMNS,
    MESSAGE_ID_COLUMNS,
    FolderTopic,
    open_topic,
)
from flowtally.streaming.ordering import for_each_ordered_batch
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch, replace_snapshots
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable, SnapshotTable
from flowtally.workspace import materialized

POSITION_LIMIT = 10_000
BROKER_DAY_KEYS = ("broker_code", "trade_date")

_SIDES = ("buy", "sell")
_ALERT_SCHEMA = (
    "msg_partition long, msg_offset long, broker_code string, trade_date date, net long"
)


def running_net(windows: DataFrame) -> DataFrame:
    """Add ``running_buy``, ``running_sell`` and ``net`` to the market-wide window totals."""
    running_totals = with_running_sums(
        windows,
        {"running_buy": col("buy"), "running_sell": col("sell")},
        block=week_start(col("window_start")),
        order=["window_start"],
    )
    return _with_net_position(running_totals)


def start_running_net(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Overwrite the market-wide running totals (one row per window) after each batch."""
    windows = compute_window_totals(timed_trades(messages)).drop("trades")
    return replace_snapshots(windows, output, spec, finish=running_net)


class BrokerPositions:
    """Running totals per broker and window in ``<output>/windows``, indexed by ``<output>/days``.

    Each batch reads a broker's windows starting from the last trading day before the earliest
    change, and rewrites them from that change onward. Trades are pre-aggregated by window, which
    limits skew: even the busiest broker contributes at most 96 rows per day to its task.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.windows = KeyedTable(
            spark, f"{output}/windows", [*BROKER_DAY_KEYS, "window_start"]
        )
        self._days = KeyedTable(spark, f"{output}/days", BROKER_DAY_KEYS)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            updated_days = updates.select(*BROKER_DAY_KEYS).distinct()
            self._days.upsert(updated_days, batch_id)
            all_days = self._days.with_stored(
                updated_days, batch_id, updates.select("broker_code")
            )
            days_to_read = self._days_to_read(all_days)
            initial_totals = {f"running_{side}": col(side) for side in _SIDES}
            recent_windows = self.windows.overlaid(
                updates.withColumns(initial_totals), batch_id, days_to_read
            )
            self.windows.upsert(self._revised(recent_windows), batch_id)

    @staticmethod
    def _days_to_read(days: DataFrame) -> DataFrame:
        broker_window = Window.partitionBy("broker_code")
        trade_date = col("trade_date")
        return (
            days.withColumn(
                "first_change",
                F.min(when(~col("stored"), trade_date)).over(broker_window),
            )
            .withColumn(
                "lead_in",
                F.max(when(trade_date < col("first_change"), trade_date)).over(
                    broker_window
                ),
            )
            .filter(trade_date >= coalesce("lead_in", "first_change"))
            .select(*BROKER_DAY_KEYS)
        )

    @staticmethod
    def _revised(recent_windows: DataFrame) -> DataFrame:
        """Recompute each broker's running totals from its earliest changed window onward.

        The sums are seeded with the first row's running totals, which cover all earlier windows.
        """
        running_window = Window.partitionBy("broker_code").orderBy("window_start")
        running_columns = {"changed": bool_or(~col("stored")).over(running_window)}
        for side in _SIDES:
            increment = when(col("is_first"), col(f"running_{side}")).otherwise(
                col(side)
            )
            running_columns[f"running_{side}"] = F.sum(increment).over(running_window)
        flagged = recent_windows.withColumn(
            "is_first", row_number().over(running_window) == 1
        )
        recomputed = flagged.withColumns(running_columns).filter("changed")
        return _with_net_position(recomputed.drop("changed", "stored", "is_first"))


def start_broker_positions(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Maintain running totals per broker and window. A late trade updates all later windows."""
    totals = compute_window_totals(timed_trades(messages), ["broker_code"]).drop(
        "window_end", "trades"
    )
    totals_with_date = totals.withColumn("trade_date", col("window_start").cast("date"))
    positions = BrokerPositions(messages.sparkSession, output)
    return for_each_batch(totals_with_date, spec, positions.write_batch, "update")


def position_moves(trades: DataFrame) -> DataFrame:
    """Return each buy or sell as a signed delta to its broker's daily ``net`` position."""
    amount = col("amount").cast("bigint")
    return (
        trades.filter(col("trade_type").isin(BUY, SELL))
        .dropna(subset=["broker_code", "amount"])
        .select(
            *LOG_ORDER_COLUMNS,
            "broker_code",
            col("trade_time").cast("date").alias("trade_date"),
            when(col("trade_type") == BUY, amount).otherwise(-amount).alias("net"),
        )
    )


def find_limit_breaches(
    deltas: DataFrame, block_nets: DataFrame, limit: int
) -> DataFrame:
    """Return the deltas that, applied in log order, push the absolute daily net above ``limit``.

    ``deltas`` must come from ``with_balanced_blocks``. A row without a log position is an opening
    position: it sorts first and never triggers an alert. ``block_nets`` holds the sum of the deltas
    per broker, day and block.
    """
    positions = with_running_sums(
        deltas,
        {"after": col("net")},
        keys=BROKER_DAY_KEYS,
        order=LOG_ORDER_COLUMNS,
        block_sums=block_nets.select(
            *BROKER_DAY_KEYS, "_block", col("net").alias("after")
        ),
    )
    crosses_limit = (F.abs(col("after") - col("net")) <= limit) & (
        F.abs("after") > limit
    )
    return positions.filter(crosses_limit & col("msg_time").isNotNull()).select(
        *MESSAGE_ID_COLUMNS, *BROKER_DAY_KEYS, col("after").alias("net")
    )


def start_position_alerts(
    messages: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    limit: int = POSITION_LIMIT,
    alert_topic: str | None = None,
    head_start: str = "1 hour",
) -> StreamingQuery:
    """Publish a JSON alert, keyed by broker, when a broker's daily net position crosses ``limit``.

    Alerts go to ``alert_topic``, which defaults to the directory ``<output>/alerts``. Positions are
    persisted between batches in ``<output>/positions`` rather than in per-key streaming state,
    which would route all trades of a high-volume broker through a single task.

    Trades are processed in log order even if a partition lags; see ``for_each_ordered_batch``,
    which also documents ``head_start``.
    """
    spark = messages.sparkSession
    positions = KeyedTable(spark, f"{output}/positions", BROKER_DAY_KEYS)
    alerts = open_topic(spark, alert_topic or f"{output}/alerts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        blocks = with_balanced_blocks(
            positions.with_stored(batch, batch_id), BROKER_DAY_KEYS, LOG_ORDER_COLUMNS
        )
        with materialized(blocks, "position-moves") as deltas, cached(
            _compute_block_nets(deltas)
        ) as block_nets:
            breaches = find_limit_breaches(deltas, block_nets, limit)
            alerts.send(
                encode_json(breaches, "broker_code", breaches.columns), batch_id
            )
            positions.upsert(_compute_daily_nets(block_nets), batch_id)

    deltas = position_moves(timed_trades(messages))
    return for_each_ordered_batch(
        messages, deltas, f"{output}/held", spec, write_batch, head_start
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    alert = from_json(col("msg_value").cast("string"), _ALERT_SCHEMA)
    return messages.select(alert.alias("alert")).select("alert.*")


def trade_running_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide running buy, sell and net totals across 15-minute windows."""
    output = run_replay(
        start_running_net, stream_table(spark, data_dir, "trade_messages")
    )
    return SnapshotTable(spark, output).read()


def broker_running_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's running buy, sell and net totals across 15-minute windows."""
    output = run_replay(
        start_broker_positions, stream_table(spark, data_dir, "trade_messages")
    )
    return BrokerPositions(spark, output).windows.read().drop("trade_date", *_SIDES)


def broker_position_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for trades that pushed a broker's daily net position past the limit."""
    messages = stream_table(spark, data_dir, "trade_messages", at_once=True)
    output = run_replay(start_position_alerts, messages)
    return decode_alerts(FolderTopic(spark, f"{output}/alerts").read())


def _compute_block_nets(deltas: DataFrame) -> DataFrame:
    """Sum ``net`` per broker, day and block, partitioned so later per-day steps avoid a shuffle."""
    block_nets = deltas.groupBy(*BROKER_DAY_KEYS, "_block").agg(
        F.sum("net").alias("net")
    )
    return block_nets.repartition(*BROKER_DAY_KEYS)


def _compute_daily_nets(block_nets: DataFrame) -> DataFrame:
    """Sum the block totals per broker and day.

    Uses a window function because a ``groupBy`` here would hold both the partial and the final
    aggregation hash tables in one task.
    """
    day_window = Window.partitionBy(*BROKER_DAY_KEYS)
    totals = block_nets.withColumns(
        {"net": F.sum("net").over(day_window), "last": F.max("_block").over(day_window)}
    )
    return totals.filter(col("_block") == col("last")).select(*BROKER_DAY_KEYS, "net")


def _with_net_position(running_totals: DataFrame) -> DataFrame:
    return running_totals.withColumn("net", col("running_buy") - col("running_sell"))
