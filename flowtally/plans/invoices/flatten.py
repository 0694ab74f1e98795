"""Flatten invoices into JSON files with one record per line item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType

from flowtally.plans.invoices.files import stream_invoice_files
from flowtally.plans.invoices.records import (
    ITEM_SOURCE_COLUMNS,
    decode_invoices,
    explode_line_items,
    log_date,
    read_item_files,
    with_wire_names,
)
from flowtally.sources.landing import (
    file_names,
    land_files,
    restore_folder,
    split_into_batches,
)
from flowtally.sources.tables import read_table, stream_table
from flowtally.streaming.replay import Replay, run_replay
from flowtally.streaming.sinks import append_files
from flowtally.streaming.spec import StreamSpec
from flowtally.workspace import new_workspace


def start_flatten(
    invoices: DataFrame,
    output: str,
    spec: StreamSpec,
    *,
    keep: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the line items of decoded invoices, with their ``keep`` columns, as JSON files."""
    items = with_wire_names(explode_line_items(invoices, [*keep, *partition_by]))
    return append_files(items, output, spec, "json", partition_by)


def start_topic_flatten(
    messages: DataFrame, output: str, spec: StreamSpec, *, by_log_date: bool = False
) -> StreamingQuery:
    """Append the line items of invoice messages as JSON, optionally partitioned by ``log_date``."""
    invoices = decode_invoices(messages, ITEM_SOURCE_COLUMNS).select("*", log_date())
    return start_flatten(
        invoices, output, spec, partition_by=["log_date"] if by_log_date else []
    )


def invoice_files_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed invoice files and return their line items."""
    folder = restore_folder(spark, data_dir, "invoice_file_lines")
    output = run_replay(
        start_flatten, stream_invoice_files(spark, folder, files_per_batch=None)
    )
    return read_item_files(spark, output)


def invoice_topic_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the invoice topic and return its line items."""
    output = run_replay(
        start_topic_flatten, stream_table(spark, data_dir, "invoice_messages")
    )
    return read_item_files(spark, output)


def invoice_flatten_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and restart of the flatten job, and return totals per input file and run.

    The first run processes half of the files in several batches and fails after writing the last
    batch but before committing it. The remaining files then land, and a second run resumes from
    the checkpoint.
    """
    lines = read_table(spark, data_dir, "invoice_file_lines")
    first_half_size, (first_half, *remaining_batches) = split_into_batches(
        lines, file_names(lines), 2
    )
    folder = new_workspace(spark, "landing").make_folder()
    invoices = stream_invoice_files(
        spark, str(folder), files_per_batch=(first_half_size + 1) // 2
    )
    replay = Replay(spark, "flatten_restart")

    def run_flatten(run_no: int) -> None:
        tagged_invoices = invoices.withColumn("run_no", lit(run_no))
        replay.run(start_flatten, tagged_invoices, keep=["file_name", "run_no"])

    land_files(first_half, folder)
    run_flatten(1)
    replay.forget_last_commit()
    for batch in remaining_batches:
        land_files(batch, folder)
    run_flatten(2)

    items = read_item_files(
        spark, replay.output, file_name=StringType(), run_no=IntegerType()
    )
    return items.groupBy("file_name", "run_no").agg(
        count("*").alias("item_rows"), F.sum("total_value").alias("total_value")
    )
