"""Tests for landing folders, topics and schema inference. All host names are fictitious."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, StringType

from flowtally.operators.inference import infer_json_schema
from flowtally.paths import SharedPath
from flowtally.plans.invoices.files import (
    compare_with_declared_schema,
    invoice_schema_inference,
    stream_invoice_files,
)
from flowtally.plans.invoices.flatten import start_flatten
from flowtally.plans.invoices.records import read_item_files
from flowtally.plans.prices.loading import start_price_intake
from flowtally.plans.prices.records import read_price_files, stream_price_files
from flowtally.schemas import FILE_LINE_SCHEMA, MESSAGE_SCHEMA
from flowtally.sources.files import source_file_name
from flowtally.sources.landing import land_files
from flowtally.sources.text import stream_lines
from flowtally.sources.topics import (
    EARLIEST,
    FolderTopic,
    from_kafka_records,
    open_topic,
)
from flowtally.streaming.replay import run_replay
from flowtally.streaming.tables import read_output
from tests.builders import make_df, invoice, item, read_stored_rows
from tests.comparison import assert_same_rows
from tests.odd_tables import PRICE_FILES
from tests.plain_python import parse_object


@pytest.mark.parametrize(
    "files, longest, is_remote", [(100, 10_000, False), (101, 10_001, True)]
)
def test_land_files_writes_complete_files_for_any_size_and_storage(
    spark, tmp_path, files, longest, is_remote
):
    names = [*PRICE_FILES, "", "~x.gz", "y._COPYING_"]
    names += [f"T{number}.csv" for number in range(files - len(names))]
    content = {name: [name, "", "é "] for name in names} | {
        names[2]: [*map(str, range(longest))]
    }
    lines = [(name, text) for name in names for text in content[name]]
    lines_df = make_df(
        spark,
        FILE_LINE_SCHEMA,
        [(line_id, *line) for line_id, line in enumerate(lines)][::-1],
    )
    folder = f"viewfs://remote/shared/{tmp_path.name}" if is_remote else str(tmp_path)
    land_files(lines_df, SharedPath(spark, folder))

    landed_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    expected = [
        (name, "".join(f"{text}\n" for text in content[name])) for name in names
    ]
    assert_same_rows(landed_df.select(source_file_name(), "value"), expected)


def test_land_files_optionally_splits_file_and_preserves_source_name(spark, tmp_path):
    lines = [(line_id, "long.json", str(line_id)) for line_id in [*range(999), 10**12]]
    lines.append((-1, "short.json", "x"))
    land_files(
        make_df(spark, FILE_LINE_SCHEMA, lines),
        SharedPath(spark, tmp_path),
        piece_lines=4,
    )
    assert (
        max(len(path.read_text().split()) for path in tmp_path.glob("*/part-*")) <= 200
    )
    (tmp_path / "a plain+file.json").write_text("y")
    landed_df = spark.read.text(str(tmp_path), recursiveFileLookup=True)
    expected = [line[1:] for line in lines] + [("a plain+file.json", "y")]
    assert_same_rows(landed_df.select(source_file_name(), "value"), expected)


def test_kafka_url_is_parsed_into_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/invoices?minPartitions=64")
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "minPartitions": "64",
    }
    assert topic.write_options() == {
        **common_options,
        "topic": "invoices",
        "kafka.acks": "all",
    }
    assert topic.read_options(EARLIEST, batch_limit=500) == {
        **common_options,
        "subscribe": "invoices",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.read_options({0: 7}, None)["startingOffsets"] == '{"invoices": {"0": 7}}'
    )
    assert (
        topic.read_options("1970-01-01 02:00+01:00", None)["startingTimestamp"]
        == "3600000"
    )
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_map_to_message_schema_in_utc(spark):
    records_df = spark.sql("""
        SELECT X'01' AS key, X'02' AS value, 'trades' AS topic, 3 AS partition, 4L AS offset,
               timestamp_seconds(60) AS timestamp, 1 AS timestampType
        """)
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert messages_df.first() == (
        4,
        3,
        "trades",
        datetime(1970, 1, 1, 0, 1),
        1,
        b"\x01",
        b"\x02",
    )


def test_folder_topic_assigns_unique_partition_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = spark.range(20).select(lit("k").alias("key"), lit("v").alias("value"))
    for batch_id in (None, None, 1, 1):
        topic.send(messages_df, batch_id)
    partition_offsets = topic.read().select("msg_partition", "msg_offset").collect()
    assert len(partition_offsets) == len(set(partition_offsets)) == 60


def test_socket_url_returns_streaming_lines(spark):
    lines_df = stream_lines(spark, "socket://text-feed:9999")
    assert lines_df.isStreaming and lines_df.dtypes == [("line_text", "string")]


def reference_infer_types(values: list, path: str = "") -> dict[str, str]:
    values = [value for value in values if value is not None]
    types = {
        float if type(v) is int and not -(2**63) <= v < 2**63 else type(v)
        for v in values
    }
    nested_types = {}
    if types == {dict}:
        for name in {name for value in values for name in value}:
            field_values = [value.get(name) for value in values]
            nested_types |= reference_infer_types(
                field_values, f"{path}.{name}" if path else name
            )
    if types == {list}:
        nested_types = reference_infer_types(
            [element for value in values for element in value], f"{path}[]"
        )
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }
    types = {float} if types == {int, float} else types
    inferred_type = (
        type_names.get(types.pop(), "string") if len(types) == 1 else "string"
    )
    return {path: inferred_type, **nested_types} if path else nested_types


def test_inferred_invoice_schema_matches_reference(spark, data_dir):
    records = [
        parse_object(row["line_text"])
        for row in read_stored_rows(data_dir, "invoice_file_lines")
    ]
    result_df = invoice_schema_inference(spark, data_dir)
    assert_same_rows(result_df.drop("declared"), reference_infer_types(records).items())
    declared = dict(result_df.select("field_path", "declared").collect())
    assert declared["InvoiceLineItems"] and not declared["TaxableAmount"]


def test_single_record_can_change_inferred_type(spark):
    lines = [
        '{"whole": 1, "widened": 1, "mixed": {"lost": 1}, "none": null, "empty": [], "flag": true}',
        '{"whole": -9223372036854775808, "widened": 2.0, "mixed": 1, "huge": 9223372036854775808}',
        '{"Whole": "case matters", "odd `name`: <x>": {"a b": [[1e3], null]}, "object": {}}',
        '{"twice": "text", "twice": 1, "flag": false, "either": [true, 1], "OBJECT<": 0.10}',
        '{"whole": "not an object"} trailing',
        '[{"whole": "not an object"}]',
    ]
    schema = infer_json_schema(make_df(spark, "line string", zip(lines)), "line")
    expected = reference_infer_types(list(map(parse_object, lines)))
    assert_same_rows(
        compare_with_declared_schema(spark, schema).drop("declared"), expected.items()
    )


def test_invoice_stream_reuses_saved_inferred_schema(spark, tmp_path):
    folder = tmp_path / "landing"
    schema_path = str(tmp_path / "schema.json")
    folder.mkdir()
    Path(folder, "1.json").write_text(
        json.dumps(invoice("1", item("A", quantity=2**40)))
    )
    output = run_replay(
        start_flatten,
        stream_invoice_files(spark, str(folder), inferred_schema=schema_path),
    )
    assert spark.read.json(output).first().ItemQty == 2**40

    Path(folder, "2.json").write_text(json.dumps(invoice("2", {"ItemQty": "many"})))
    restarted_df = stream_invoice_files(spark, str(folder), inferred_schema=schema_path)
    assert "item_qty:bigint" in restarted_df.schema.simpleString()


def test_inference_adds_undeclared_fields_and_nulls_only_malformed_values(
    spark, tmp_path
):
    folder = tmp_path / "landing"
    schema_path = str(tmp_path / "schema.json")
    folder.mkdir()
    items = [{"ItemQty": quantity, "Colour": "red"} for quantity in (1, 2, 3, "two")]
    Path(folder, "1.json").write_text(
        json.dumps(invoice("1", *items, TaxableAmount=9.5))
    )
    invoices_df = stream_invoice_files(spark, str(folder), inferred_schema=schema_path)
    output = run_replay(start_flatten, invoices_df, keep=["taxable_amount"])
    items_df = read_item_files(
        spark, output, taxable_amount=DoubleType(), colour=StringType()
    )
    expected = [(quantity, 9.5, "red") for quantity in (1, 2, 3, None)]
    assert_same_rows(items_df.select("item_qty", "taxable_amount", "colour"), expected)


def test_price_stream_infers_column_order_and_reads_three_files_per_batch(
    spark, tmp_path
):
    header = "Name,Date,Open,High,Low,Close,Adj Close,Volume"
    for number in range(4):
        (tmp_path / f"{number}.csv").write_text(
            f"{header}\nABC,2023-01-02,1,2.5,0.5,2,2,10\n"
        )
    prices_df = stream_price_files(spark, str(tmp_path), infer=True)
    output_df = read_output(spark, run_replay(start_price_intake, prices_df)).drop(
        "file_name"
    )
    row = date(2023, 1, 2), 1.0, 2.5, 0.5, 2.0, 2.0, 10, "ABC"
    assert_same_rows(output_df, [(*row, 0)] * 3 + [(*row, 1)])
    loaded_df = read_price_files(spark, f"{tmp_path}/*.csv", infer=True)
    assert_same_rows(loaded_df.drop("file_name"), [row] * 4)
