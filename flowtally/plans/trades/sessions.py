"""Sessionization: group each broker's trades into sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    row_number,
    sequence,
    transform,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import epoch_seconds
from flowtally.operators.windows import with_session_start
from flowtally.plans.trades.records import side_totals, timed_trades
from flowtally.sources.tables import stream_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

SESSION_KEYS = ("broker_code", "first_trade")


def build_partial_sessions(trades: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate trades to one row per broker and time bucket of ``gap_seconds``.

    Trades in the same bucket always belong to the same session, so the number of partial sessions
    per broker is bounded by the time range, regardless of trade volume.
    """
    bucket = floor(epoch_seconds(col("trade_time")) / max(gap_seconds, 1)).alias(
        "stretch"
    )
    time_bounds = [
        F.min("trade_time").alias("first_trade"),
        F.max("trade_time").alias("last_trade"),
    ]
    partial_sessions = trades.groupBy("broker_code", bucket).agg(
        *time_bounds, *side_totals()
    )
    return partial_sessions.select(*SESSION_KEYS, "last_trade", "trades", "buy", "sell")


def merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge new partial sessions with the ``stored`` sessions in the input and return the changes.

    The result contains new or updated sessions, plus the stored sessions that were merged into an
    earlier one, which are flagged ``absorbed``.
    """
    sessionized = with_session_start(
        partial_sessions, ["broker_code"], "first_trade", "last_trade", gap_seconds
    )
    session_window = Window.partitionBy("broker_code", "session_start").orderBy(
        "first_trade"
    )
    full_frame = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = row_number().over(session_window) == 1
    merged = sessionized.select(
        *SESSION_KEYS,
        F.max("last_trade").over(full_frame).alias("last_trade"),
        *[
            F.sum(name).over(full_frame).alias(name)
            for name in ("trades", "buy", "sell")
        ],
        (is_first & bool_or(~col("stored")).over(full_frame)).alias("grown"),
        (col("stored") & (col("first_trade") > col("session_start"))).alias("absorbed"),
    )
    return merged.filter(col("grown") | col("absorbed")).drop("grown")


def start_broker_sessions(
    messages: DataFrame, output: str, spec: StreamSpec, *, gap_seconds: int = 15 * 60
) -> StreamingQuery:
    """Maintain broker sessions in a keyed table. A gap longer than ``gap_seconds`` ends a session.

    Late trades are never dropped: one that bridges a gap merges the two adjacent sessions. Each
    batch reads only the sessions that started on a day within one gap of its trades, plus those
    that ``<output>/overnight`` lists as extending into such a day.
    """
    spark = messages.sparkSession
    sessions = KeyedTable(spark, output, SESSION_KEYS)
    overnight_index = KeyedTable(spark, f"{output}/overnight", ["day", "broker_code"])

    def explode_days(start: Column, end: Column) -> Column:
        epoch_days = sequence(
            unix_date(start.cast("date")), unix_date(end.cast("date"))
        )
        return explode(transform(epoch_days, lambda n: date_from_unix_date(n))).alias(
            "day"
        )

    def write_batch(trades: DataFrame, batch_id: int) -> None:
        first_trade = col("first_trade")
        last_trade = col("last_trade")
        gap = expr(f"INTERVAL {gap_seconds} SECONDS")
        with cached(build_partial_sessions(trades, gap_seconds)) as partial_sessions:
            affected_days = partial_sessions.select(
                explode_days(first_trade - gap, last_trade + gap), "broker_code"
            )
            start_times = affected_days.select(
                col("day").cast("timestamp_ntz").alias("first_trade")
            )
            if not overnight_index.is_new(before=batch_id):
                start_times = start_times.union(
                    overnight_index.read(batch_id, affected_days).select(first_trade)
                )
            combined = sessions.with_stored(
                partial_sessions,
                batch_id,
                partial_sessions.select("broker_code"),
                start_times,
            )
            sessions.upsert(
                merge_partial_sessions(combined, gap_seconds),
                batch_id,
                delete_flag="absorbed",
            )
        session_days = sessions.changes([batch_id]).select(
            explode_days(first_trade, last_trade), *SESSION_KEYS
        )
        overnight_index.upsert(
            session_days.filter(col("day") > first_trade.cast("date")), batch_id
        )

    trades = timed_trades(messages).filter(col("broker_code").isNotNull())
    projected = trades.select("broker_code", "trade_time", "trade_type", "amount")
    return for_each_batch(projected, spec, write_batch)


def broker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's trading sessions and their totals, using a 15-minute inactivity gap."""
    output = run_replay(
        start_broker_sessions, stream_table(spark, data_dir, "trade_messages")
    )
    return KeyedTable(spark, output, SESSION_KEYS).read()
