"""Customer notifications of the loyalty points earned per invoice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType

from flowtally.operators.codec import encode_json
from flowtally.plans.invoices.records import decode_invoices
from flowtally.schemas import record
from flowtally.sources.tables import stream_table
from flowtally.sources.topics import FolderTopic, Topic, send_stream
from flowtally.streaming.replay import run_replay
from flowtally.streaming.spec import StreamSpec

POINTS_PER_CURRENCY_UNIT = 0.2
POINTS_INPUT_COLUMNS = ("invoice_number", "customer_card_no", "total_amount")

NOTIFICATION_SCHEMA = record(
    CustomerCardNo=StringType(), TotalAmount=DoubleType(), loyalty_points=IntegerType()
)


def loyalty_points(amount: Column) -> Column:
    """Convert an amount to points, rounding half away from zero. Return null on 32-bit overflow."""
    return F.round(amount * POINTS_PER_CURRENCY_UNIT).try_cast("int")


def build_notification_messages(
    invoices: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each invoice's card, amount and points as a JSON message keyed by invoice number."""
    fields = {
        "CustomerCardNo": col("customer_card_no"),
        "TotalAmount": col("total_amount"),
        "loyalty_points": loyalty_points(col("total_amount")),
    }
    return encode_json(
        invoices.withColumns(fields), "invoice_number", list(fields), keep
    )


def parse_notification(value: Column) -> Column:
    """Parse a notification's JSON value into a ``NOTIFICATION_SCHEMA`` struct."""
    return from_json(value.cast("string"), NOTIFICATION_SCHEMA)


def start_notifications(
    messages: DataFrame,
    output: str | Topic,
    spec: StreamSpec,
    *,
    skip_malformed: bool = False
) -> StreamingQuery:
    """Publish a notification for every invoice message, regardless of customer type.

    A malformed message produces a notification with a null key and the value ``{}``, unless
    ``skip_malformed`` is set.
    """
    invoices = decode_invoices(messages, POINTS_INPUT_COLUMNS)
    if skip_malformed:
        invoices = invoices.filter(~col("malformed"))
    return send_stream(build_notification_messages(invoices), output, spec)


def loyalty_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the invoice topic and return the published notifications with their parsed fields."""
    output = run_replay(
        start_notifications, stream_table(spark, data_dir, "invoice_messages")
    )
    published = FolderTopic(spark, output).read()
    return published.withColumn("fields", parse_notification(col("msg_value"))).select(
        col("msg_key").cast("string").alias("notification_key"),
        col("msg_value").cast("string").alias("payload"),
        col("fields.CustomerCardNo").alias("customer_card_no"),
        col("fields.TotalAmount").alias("total_amount"),
        "fields.loyalty_points",
    )
