"""Round trips: buys followed shortly by a sell of the same amount from the same broker.

Joining buys directly to sells would produce a cross product of a broker's equal-amount trades.
Instead, sells are counted per second and each buy looks up its matches in those counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, sequence, when
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.times import epoch_millis_to_date, epoch_seconds
from flowtally.operators.joins import salted_join
from flowtally.plans.trades.records import BUY, SELL, timed_trades
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import MESSAGE_ID_COLUMNS
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable

# Trades are only compared within the same broker, amount and time bucket (``stretch``).
_MATCH_KEYS = ("broker_code", "amount", "stretch")
_TOLERANCES_PER_BUCKET = 10
_PURCHASE_KEYS = ("buy_time", *MESSAGE_ID_COLUMNS)


def bucket_trade_legs(trades: DataFrame, within_seconds: int) -> DataFrame:
    """Assign buys and sells to time buckets.

    A sell is duplicated into the previous bucket if it could match a buy there.
    """
    trade_seconds = epoch_seconds(col("trade_time"))
    lookback = when(col("trade_type") == SELL, within_seconds).otherwise(0)
    width = _TOLERANCES_PER_BUCKET * max(within_seconds, 1)
    buckets = sequence(
        floor((trade_seconds - lookback) / width), floor(trade_seconds / width)
    )
    is_valid = col("trade_type").isin(BUY, SELL) & (col("amount") > 0)
    legs = trades.filter(is_valid & col("broker_code").isNotNull()).select(
        *MESSAGE_ID_COLUMNS,
        "broker_code",
        "amount",
        "trade_time",
        (col("trade_type") == SELL).alias("is_sale"),
        explode(buckets).alias("stretch"),
    )
    return legs.withColumn(
        "stretch_date", epoch_millis_to_date(col("stretch") * width * 1000)
    )


def match_legs(legs: DataFrame, within_seconds: int) -> DataFrame:
    """Return one row per buy that has a matching sell 0 to ``within_seconds`` seconds later."""
    match_window = (
        Window.partitionBy(*_MATCH_KEYS)
        .orderBy(epoch_seconds(col("trade_time")))
        .rangeBetween(0, within_seconds)
    )
    sell_time = when(col("sales") > 0, col("trade_time"))
    sell_counts = (
        legs.groupBy(*_MATCH_KEYS, "trade_time")
        .agg(count_if("is_sale").alias("sales"))
        .select(
            *_MATCH_KEYS,
            col("trade_time").alias("buy_time"),
            F.min(sell_time).over(match_window).alias("first_sell_time"),
            F.sum("sales").over(match_window).alias("sells"),
        )
        .filter(col("sells") > 0)
    )
    buys = legs.filter(~col("is_sale")).withColumnRenamed("trade_time", "buy_time")
    return salted_join(
        buys, sell_counts, [*_MATCH_KEYS, "buy_time"], spread_by="msg_offset"
    ).select(
        *MESSAGE_ID_COLUMNS,
        "broker_code",
        "amount",
        "buy_time",
        "first_sell_time",
        "sells",
    )


def start_round_trips(
    messages: DataFrame, output: str, spec: StreamSpec, *, within_seconds: int = 60
) -> StreamingQuery:
    """Upsert buys that have a matching sell into the keyed table ``<output>/matches``.

    All legs are stored in ``<output>/legs``, so a trade is matched however late it arrives. Each
    batch reads only the days, and rematches only the time buckets, in which it has a trade.
    """
    spark = messages.sparkSession
    bucket_keys = ["stretch_date", *_MATCH_KEYS]
    legs = KeyedTable(spark, f"{output}/legs", [*bucket_keys, *MESSAGE_ID_COLUMNS])
    matches = KeyedTable(spark, f"{output}/matches", _PURCHASE_KEYS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            legs.upsert(batch, batch_id)
            affected_legs = legs.with_stored(
                batch, batch_id, matching=batch.select(*bucket_keys)
            )
            matches.upsert(match_legs(affected_legs, within_seconds), batch_id)

    return for_each_batch(
        bucket_trade_legs(timed_trades(messages), within_seconds), spec, write_batch
    )


def trade_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buys followed within a minute by a sell of the same amount from the same broker."""
    output = run_replay(
        start_round_trips, stream_table(spark, data_dir, "trade_messages")
    )
    return KeyedTable(spark, f"{output}/matches", _PURCHASE_KEYS).read()
