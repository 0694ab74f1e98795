"""Streaming text sources, each returning the single column ``line_text``."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from flowtally.sources.files import stream_files
from flowtally.sources.tables import is_archive, stream_parquet


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from ``socket://host:port``, a ``*.parquet`` table or a folder of text files.

    File sources are replayable. A socket is not, so its in-flight lines are lost in a crash.
    """
    if location.startswith("socket://"):
        url = urlsplit(location)
        lines_df = spark.readStream.load(
            format="socket", host=url.hostname, port=url.port
        )
    elif is_archive(location):
        lines_df = stream_parquet(spark, location, "line_text string", files_per_batch)
    else:
        lines_df = stream_files(
            spark, location, "text", "value string", files_per_batch
        )
    return lines_df.toDF("line_text")
