"""Points per card: live balances from the invoice stream, and statements from stored invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.ranking import latest_per_key
from flowtally.operators.running import with_balanced_blocks, with_running_sums
from flowtally.plans.invoices.records import decode_invoices, log_date
from flowtally.plans.loyalty.notifications import POINTS_INPUT_COLUMNS, loyalty_points
from flowtally.sources.tables import read_table, stream_table
from flowtally.sources.topics import LOG_ORDER_COLUMNS
from flowtally.streaming.replay import run_replay
from flowtally.streaming.sinks import cached, for_each_batch
from flowtally.streaming.spec import StreamSpec
from flowtally.streaming.tables import KeyedTable
from flowtally.workspace import materialize

CARD = "customer_card_no"

_MEASURES = ("invoice_count", "unscored_invoices", "balance")


class LoyaltyLedger:
    """Ledger of the points credited per invoice and the resulting card balances.

    The streaming state holds each invoice's latest message and its log dates, and
    ``<output>/credits`` stores the credit posted for it on each of those dates. Each micro-batch
    reverses the previous credit of its invoices, reading only those dates, and posts the current
    credit to ``<output>/balances``. Resending an invoice is therefore idempotent, and a reissued
    invoice can move its points to another card.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.credits = KeyedTable(
            spark, f"{output}/credits", ["log_date", "invoice_number"]
        )
        self.balances = KeyedTable(spark, f"{output}/balances", [CARD])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.credits.upsert(
                batch_df.drop("log_dates").select("*", log_date()), batch_id
            )
            credit_keys = batch_df.select(
                explode("log_dates").alias("log_date"), "invoice_number"
            )
            prior_credits = self.credits.read(before=batch_id, matching=credit_keys)
            postings = _build_postings(batch_df, sign=1)
            reversals = _build_postings(
                latest_per_key(prior_credits, ["invoice_number"], LOG_ORDER_COLUMNS),
                sign=-1,
            )
            entries = self.balances.with_stored(
                postings.unionByName(reversals), batch_id
            )
            totals = entries.groupBy(CARD).agg(
                *[F.sum(name).alias(name) for name in _MEASURES]
            )
            balance_updates = totals.withColumn("emptied", col("invoice_count") == 0)
            self.balances.upsert(balance_updates, batch_id, delete_flag="emptied")


def start_loyalty_balances(
    messages: DataFrame, output: str, spec: StreamSpec
) -> StreamingQuery:
    """Maintain each card's points balance, using the latest message per invoice number."""
    invoices = decode_invoices(messages, POINTS_INPUT_COLUMNS).filter(
        col("invoice_number").isNotNull()
    )
    points = loyalty_points(col("total_amount")).alias("points")
    latest_invoices = invoices.groupBy("invoice_number").agg(
        F.max(struct(*LOG_ORDER_COLUMNS, CARD, points)).alias("last"),
        collect_set(log_date()).alias("log_dates"),
    )
    ledger = LoyaltyLedger(messages.sparkSession, output)
    changes = latest_invoices.select("invoice_number", "last.*", "log_dates")
    return for_each_batch(changes, spec, ledger.write_batch, "update")


def build_card_statements(invoices: DataFrame) -> DataFrame:
    """Return each card's distinct invoices with their points and a time-ordered running balance.

    To avoid skew, a hot key such as a house card is split across tasks in proportion to its share
    of all invoices.
    """
    order_columns = ["created_time", "invoice_number", "total_amount"]
    entries = invoices.select(CARD, *order_columns).dropna().distinct()
    entries_with_points = entries.withColumn(
        "loyalty_points", loyalty_points(col("total_amount"))
    )
    blocks = materialize(
        with_balanced_blocks(entries_with_points, [CARD], order_columns),
        "statement-entries",
    )
    points = coalesce("loyalty_points", lit(0))
    return with_running_sums(
        blocks, {"balance": points}, keys=[CARD], order=order_columns
    )


def loyalty_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the invoice topic and return each card's balance, crediting each invoice once."""
    output = run_replay(
        start_loyalty_balances, stream_table(spark, data_dir, "invoice_messages")
    )
    return LoyaltyLedger(spark, output).balances.read()


def loyalty_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's statement from the stored invoices."""
    return build_card_statements(read_table(spark, data_dir, "invoices"))


def _build_postings(credits_df: DataFrame, sign: int) -> DataFrame:
    return credits_df.filter(col(CARD).isNotNull()).select(
        CARD,
        lit(sign).alias("invoice_count"),
        when(isnull("points"), sign).otherwise(0).alias("unscored_invoices"),
        (sign * coalesce(col("points").cast("bigint"), lit(0))).alias("balance"),
    )
