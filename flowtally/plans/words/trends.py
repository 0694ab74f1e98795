"""Trending words and approximate frequent words (heavy hitters) in an unbounded stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    date_add,
    flatten,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.flatten import split_words
from flowtally.sources.tables import stream_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import replace_snapshots, upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable, SnapshotTable

DAY_WORD_KEYS = ("word_date", "word")
MIN_FREQUENT_SHARE = 0.002

_SKETCH_SHARDS = 8


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """Return ``word_count`` per day and word.

    A null line counts as an empty token, so every day with at least one input line has a row.
    """
    word_date = col("received_at").cast("date").alias("word_date")
    words = split_words(lines.fillna({"line_text": ""}), "line_text", keep=[word_date])
    return words.groupBy(*DAY_WORD_KEYS).agg(count("*").alias("word_count"))


def start_daily_word_counts(
    lines: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Upsert word counts into a table keyed by day and word."""
    return upsert_changes(daily_word_counts(lines), output, spec, DAY_WORD_KEYS)


def find_trending_words(
    daily_counts: DataFrame, min_count: int = 5, growth_factor: float = 3.0
) -> DataFrame:
    """Return words whose daily count meets both the minimum and the day-over-day growth threshold.

    The count must be at least ``min_count`` and at least ``growth_factor`` times the previous
    day's. A day that follows a day without input has no baseline and produces no rows.
    """
    previous_counts = daily_counts.select(
        date_add("word_date", 1).alias("word_date"),
        "word",
        col("word_count").alias("previous_count"),
    )
    return (
        daily_counts.filter((col("word") != "") & (col("word_count") >= min_count))
        .join(previous_counts, list(DAY_WORD_KEYS), "left")
        .fillna({"previous_count": 0})
        .filter(col("word_count") >= growth_factor * col("previous_count"))
        .join(previous_counts.select("word_date").distinct(), "word_date", "left_semi")
    )


def build_frequent_word_sketches(lines: DataFrame, share: float) -> DataFrame:
    """Return the total count (``words``) and top-k words (``candidates``) per vocabulary shard.

    A frequent-items sketch with ``n`` counters never underestimates, and overestimates by less
    than ``3 / n`` of the total. With ``10 / share`` counters that is under a third of ``share``.
    """
    words = split_words(lines, "line_text").filter(col("word") != "")
    candidates = call_function(
        "approx_top_k", col("word"), lit(int(2 / share)), lit(int(10 / share))
    )
    shard = pmod(xxhash64("word"), lit(_SKETCH_SHARDS)).alias("shard")
    return words.groupBy(shard).agg(
        count("*").alias("words"), candidates.alias("candidates")
    )


def find_frequent_words(sketches: DataFrame, share: float) -> DataFrame:
    """Return the candidates whose estimated count is at least ``share`` of the total word count."""
    merged = sketches.agg(
        F.sum("words").alias("total_words"),
        flatten(collect_list("candidates")).alias("candidates"),
    )
    candidates = inline("candidates").alias("word", "estimated_count")
    estimates = merged.select(candidates, "total_words")
    return estimates.filter(col("estimated_count") / col("total_words") >= share)


def start_frequent_words(
    lines: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    share: float = MIN_FREQUENT_SHARE
) -> StreamingQuery:
    """Write the frequent words after each batch. State is bounded by a fixed number of counters."""
    sketches = build_frequent_word_sketches(lines, share)
    return replace_snapshots(
        sketches, output, spec, lambda batch: find_frequent_words(batch, share)
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with a daily count of at least 5 and at least 3 times the previous day's."""
    output = run_replay(
        start_daily_word_counts, stream_table(spark, data_dir, "text_lines")
    )
    return find_trending_words(KeyedTable(spark, output, DAY_WORD_KEYS).read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word with a frequency of at least 0.2%, and none below 0.1%."""
    output = run_replay(
        start_frequent_words, stream_table(spark, data_dir, "text_lines")
    )
    return SnapshotTable(spark, output).read()
