"""Test Kafka-to-Kafka jobs with a fake connector. The broker address is a placeholder."""

import json
from ast import literal_eval
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from flowtally.plans.invoices.flatten import start_topic_flatten
from flowtally.plans.invoices.messages import start_avro_items
from flowtally.plans.invoices.records import read_item_files
from flowtally.plans.loyalty.notifications import start_notifications
from flowtally.plans.trades.totals import start_total_messages
from flowtally.schemas import INVOICE_SCHEMA
from flowtally.sources.topics import stream_topic
from flowtally.streaming.spec import NO_DELAY, StreamSpec
from tests.builders import as_bytes, at_time, invoice, item, trade
from tests.comparison import assert_same_rows
from tests.plain_python import avro_record, decode, flatten_line_items


def make_fake_kafka_source(
    topics: dict[str, list[bytes]], sink_dir: Path
) -> type[DataSource]:
    """Build a data source with Kafka's schema that reads ``topics`` and writes to ``sink_dir``."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            self.topic = options["subscribe"]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            timestamp = datetime(2024, 3, 4)
            values = list(enumerate(topics[self.topic]))
            records = [
                (None, value, self.topic, 0, offset, timestamp, 1)
                for offset, value in values
            ]
            return iter(records[start["next"] :]), {"next": len(records)}

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.target = [options["kafka.bootstrap.servers"], options["topic"]]

        def write(self, rows):
            for key, value in rows:
                (sink_dir / uuid4().hex).write_text(repr((*self.target, key, value)))
            return WriterCommitMessage()

    class FakeKafkaSource(DataSource):
        def schema(self):
            return """
                key binary, value binary, topic string, partition int, offset long,
                timestamp timestamp, timestampType int
            """

        def simpleStreamReader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return FakeKafkaSource


@pytest.fixture
def route(spark, tmp_path, monkeypatch):
    """Provide a function that runs a job on the given values and returns the produced messages."""

    def run_job(
        job, values: list, output: str = "kafka://broker:9092/out"
    ) -> set[tuple]:
        sink_dir = tmp_path / "sent"
        sink_dir.mkdir()
        connector = make_fake_kafka_source({"in": [*map(as_bytes, values)]}, sink_dir)
        spark.dataSource.register(connector)
        monkeypatch.setattr("flowtally.sources.topics.CONNECTOR", connector.name())
        spec = StreamSpec("routed", str(tmp_path / "checkpoint"), NO_DELAY)
        query = job(stream_topic(spark, "kafka://broker:9092/in"), output, spec)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        messages = [literal_eval(path.read_text()) for path in sink_dir.iterdir()]
        assert query.name == "routed"
        assert all(message[:2] == ("broker:9092", "out") for message in messages)
        return {message[2:] for message in messages}

    return run_job


def test_publishes_notifications_to_kafka(route):
    values = [invoice("1", CustomerCardNo="7", TotalAmount=7646.0), None]
    payload = '{"CustomerCardNo":"7","TotalAmount":7646.0,"loyalty_points":1529}'
    assert route(start_notifications, values) == {("1", payload), (None, "{}")}


def test_publishes_line_items_to_kafka_as_avro(route):
    input_invoice = invoice("1", item("A", 2), item("B"), StoreID="é")
    records = map(
        avro_record,
        flatten_line_items([decode(json.dumps(input_invoice), INVOICE_SCHEMA)]),
    )
    assert route(start_avro_items, [input_invoice, None]) == {
        ("1", record) for record in records
    }


def test_publishes_window_totals_to_kafka(route):
    [(key, value)] = route(
        start_total_messages, [trade("10:00"), trade("10:14", "SELL", 40)]
    )
    assert (key, json.loads(value)["buy"], json.loads(value)["sell"]) == (
        str(at_time("10:00")),
        100,
        40,
    )


def test_writes_line_items_from_kafka_to_files(spark, route, tmp_path):
    route(
        start_topic_flatten,
        [invoice("1", item("A"), item("B"))],
        str(tmp_path / "items"),
    )
    items_df = read_item_files(spark, str(tmp_path / "items")).select(
        "invoice_number", "item_code"
    )
    assert_same_rows(items_df, [("1", "A"), ("1", "B")])
