"""Running word counts. Lines are split on spaces; case and punctuation are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from flowtally.operators.flatten import split_words
from flowtally.operators.ranking import top_per_group
from flowtally.schemas import record
from flowtally.sources.tables import read_table, stream_table
from flowtally.sources.text import stream_lines
from flowtally.streaming.replay import PeriodFeed, Replay, run_replay
from flowtally.streaming.sinks import for_each_batch, replace_snapshots, upsert_changes
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import BatchLog, KeyedTable, SnapshotTable
from flowtally.workspace import new_workspace


def count_words(lines: DataFrame, count_empty: bool = False) -> DataFrame:
    """Return ``word_count`` per ``word``.

    Repeated, leading and trailing spaces produce empty tokens, counted only if ``count_empty``.
    """
    words = split_words(lines, "line_text")
    if not count_empty:
        words = words.filter(col("word") != "")
    return words.groupBy("word").agg(count("*").alias("word_count"))


def start_word_count(
    lines: DataFrame, output: str, spec: StreamSpec, *, count_empty: bool = True
) -> StreamingQuery:
    """Write a full snapshot of the running word counts after each batch."""
    return replace_snapshots(count_words(lines, count_empty), output, spec)


def start_word_table(
    lines: DataFrame, output: str, spec: StreamSpec, *, count_empty: bool = False
) -> StreamingQuery:
    """Upsert word counts into a keyed table, for vocabularies too large to rewrite every batch."""
    return upsert_changes(count_words(lines, count_empty), output, spec, ["word"])


def start_leaderboard(
    lines: DataFrame, output: str, spec: StreamSpec, *, size: int = 100
) -> StreamingQuery:
    """After each batch, append a ranked snapshot of the ``size`` most frequent words so far.

    Counts never decrease, so the top words must come from the previous snapshot or the current
    batch. The rest of the vocabulary is never read.
    """
    snapshots = BatchLog(lines.sparkSession, output)
    snapshots.declare(
        record(word_rank=IntegerType(), word=StringType(), word_count=LongType())
    )
    sort_order = [desc("word_count"), asc("word")]

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        previous = snapshots.read([batch_id - 1] if batch_id else [])
        candidates = (
            updates.orderBy(*sort_order)
            .limit(size)
            .union(previous.select(*updates.columns))
        )
        counts = (
            candidates.coalesce(1)
            .groupBy("word")
            .agg(F.max("word_count").alias("word_count"))
        )
        snapshots.append(
            top_per_group(counts, [], sort_order, size, "word_rank"), batch_id
        )

    return for_each_batch(count_words(lines), spec, write_batch, "update")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for the stream of text lines, including empty tokens."""
    output = run_replay(start_word_count, stream_table(spark, data_dir, "text_lines"))
    return SnapshotTable(spark, output).read()


def text_files_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for the documents, streamed from a directory of text files."""
    text_dir = str(new_workspace(spark, "text-files"))
    read_table(spark, data_dir, "documents").select("text").dropna().write.text(
        text_dir
    )
    output = run_replay(start_word_table, stream_lines(spark, text_dir))
    return KeyedTable(spark, output, ["word"]).read()


def word_count_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative top 100 words after each run, with one run per day of input."""
    replay = Replay(spark, "leaderboard")
    lines = read_table(spark, data_dir, "text_lines")
    feed = PeriodFeed(lines, col("received_at").cast("date"), replay.folder / "lines")
    feed.run_per_period(replay, start_leaderboard)
    batch_date = feed.period_of(col("batch_id")).alias("batch_date")
    return (
        BatchLog(spark, replay.output)
        .read()
        .select(batch_date, "word_rank", "word", "word_count")
    )
