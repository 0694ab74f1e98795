"""Test jobs whose input schema or format is not known in advance. Edge-case records are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from flowtally.plans.invoices.evolution import (
    EvolvingTable,
    invoice_table_evolution,
    start_growing_table,
)
from flowtally.plans.invoices.files import (
    InvoiceFolder,
    invoice_inferred_load,
    start_inferred_load,
)
from flowtally.plans.operations.splitting import shared_topic_split, start_topic_split
from flowtally.schemas import FILE_LINE_SCHEMA, INVOICE_SCHEMA, snake_case
from flowtally.streaming.replay import Replay, run_replay
from flowtally.streaming.tables import read_output
from tests.builders import (
    make_arrow_table,
    invoice,
    item,
    explain_plan,
    read_stored_rows,
)
from tests.comparison import assert_same_rows
from tests.plain_python import (
    avro_record,
    decode,
    flatten_line_items,
    parse_object,
    points,
)

TYPE_PREDICATES = {
    "boolean": lambda value: type(value) is bool,
    "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
    "double": lambda value: type(value) in (int, float),
    "string": lambda value: True,
}


def number(value) -> float | None:
    try:
        return float(json.loads(str(value), parse_constant=lambda _: None))
    except (TypeError, ValueError):
        return None


def test_inferred_load_matches_reference_implementation(spark, data_dir):
    expected = []
    for line in read_stored_rows(data_dir, "invoice_file_lines"):
        if (record := parse_object(line["line_text"])) is None:
            continue
        line_items = [
            x for x in record.get("InvoiceLineItems") or [] if isinstance(x, dict)
        ]
        quantities = [number(line_item.get("ItemQty")) or 0 for line_item in line_items]
        extra_fields = sorted(
            name
            for name in record.keys() - INVOICE_SCHEMA.names
            if record[name] is not None
        )
        expected.append(
            (
                line["file_name"],
                decode(line["line_text"], INVOICE_SCHEMA)["invoice_number"],
                *[
                    number(record.get(name))
                    for name in ("TotalAmount", "TaxableAmount")
                ],
                sum(int(quantity) for quantity in quantities if quantity % 1 == 0),
                ",".join(extra_fields),
            )
        )
    assert_same_rows(
        invoice_inferred_load(spark, data_dir).drop("undeclared_json"), expected
    )


def test_inferred_load_preserves_unusual_field_names_and_casts_numeric_strings(
    spark, tmp_path
):
    extra_fields = {
        "totalAmount": 1,
        "file_name": "x",
        "BatchId": 2,
        "a.b c": {"D": [1], "d": True},
    }
    line_items = [{"ItemQty": quantity} for quantity in (2, "3", 1.5, "many")]
    invoices = [
        invoice(7, *line_items, None, TotalAmount="12.5", **extra_fields),
        invoice("8", InvoiceLineItems="none", TotalAmount=4, Empty={}, Never=None),
    ]
    lines = [
        (i, "a.json", text) for i, text in enumerate([*map(json.dumps, invoices), "[]"])
    ]
    pq.write_table(
        make_arrow_table(lines, FILE_LINE_SCHEMA),
        tmp_path / "invoice_file_lines.parquet",
    )
    first, second = sorted(invoice_inferred_load(spark, str(tmp_path)).collect())
    assert first[:6] == (
        "a.json",
        "7",
        12.5,
        None,
        5,
        "BatchId,a.b c,file_name,totalAmount",
    )
    assert json.loads(first.undeclared_json) == extra_fields
    assert second[:6] == ("a.json", "8", 4.0, None, 0, "Empty")


def test_inferred_load_preserves_schema_after_crash(spark, tmp_path):
    source = InvoiceFolder(spark, str(tmp_path))
    replay = Replay(spark, "inferred")
    Path(tmp_path, "1.json").write_text('{"Tip": 1}\nbroken\n')
    replay.run(start_inferred_load, source)
    replay.forget_last_commit()
    Path(tmp_path, "2.json").write_text('{"Tip": "text", "New": 1}\n{"Tip": 2}\n')
    replay.run(start_inferred_load, source)
    expected = [("1.json", 1, 0), ("2.json", None, 1), ("2.json", 2, 1)]
    assert_same_rows(read_output(spark, replay.output), expected)


def test_table_evolution_matches_reference_implementation(spark, data_dir):
    fields_by_week = defaultdict(list)
    for message in read_stored_rows(data_dir, "invoice_pilot_messages"):
        day = message["msg_time"].date()
        decoded = decode(message["msg_value"], INVOICE_SCHEMA)
        fields = (parse_object(message["msg_value"]) or {}).items()
        fields_by_week[day - timedelta(day.weekday())] += [
            (*f, decoded) for f in fields if f[1] is not None
        ]

    known_fields = dict.fromkeys(INVOICE_SCHEMA.names, (None, None))
    counts = Counter()
    for week, fields in sorted(fields_by_week.items()):
        for new_field in {name for name, *_ in fields} - known_fields.keys():
            values = [value for name, value, _ in fields if name == new_field]
            known_fields[new_field] = week, next(
                dtype
                for dtype, matches in TYPE_PREDICATES.items()
                if all(map(matches, values))
            )
        for name, value, decoded in fields:
            dtype = known_fields[name][1]
            counts[
                name,
                (
                    TYPE_PREDICATES[dtype](value)
                    if dtype
                    else decoded[snake_case(name)] is not None
                ),
            ] += 1
    expected = [
        (name, *known_fields[name], counts[name, True], counts[name, False])
        for name in known_fields
    ]
    assert_same_rows(invoice_table_evolution(spark, data_dir), expected)


def test_evolving_table_rescues_mismatched_data_and_preserves_schema_versions_after_crash(
    spark, log
):
    replay = Replay(spark, "growing")
    log.send({"Tip": 1, "TotalAmount": "12"}, "broken")
    log.send('{"Tip": 2, "Tip": "2", "Note": [1]}')
    replay.run(start_growing_table, log.stream(), most_added=2)
    replay.forget_last_commit()
    log.send({"Tip": 3, "Note": "n", "OneTooMany": True})
    replay.run(start_growing_table, log.stream(), most_added=2)

    table = EvolvingTable(spark, replay.output)
    assert table.added_fields(before=1) == [("Tip", "bigint", 0)]
    assert table.added_fields() == [("Tip", "bigint", 0), ("Note", "string", 1)]
    assert_same_rows(
        table.read().select("msg_offset", "tip", "note", "rescued"),
        [
            (0, 1, None, {"TotalAmount": '"12"'}),
            (2, None, "[1]", {"Tip": '"2"'}),
            (3, 3, "n", {"OneTooMany": "true"}),
        ],
    )


def test_shared_topic_split_preserves_invoice_totals(spark, data_dir):
    totals = defaultdict(lambda: [0, 0, 0.0, 0, 0, 0.0])
    for message in read_stored_rows(data_dir, "invoice_messages"):
        record = decode(message["msg_value"], INVOICE_SCHEMA)
        amount, invoice_totals = (
            record["total_amount"],
            totals[record["invoice_number"]],
        )
        increments = [(1, 0, amount, points(amount), 0, 0)]
        increments += [
            (0, 1, 0, 0, *line_item[-2:]) for line_item in flatten_line_items([record])
        ]
        invoice_totals[:] = [
            sum(filter(None, column), start)
            for start, column in zip(invoice_totals, zip(*increments))
        ]
    expected = [(key, *invoice_totals) for key, invoice_totals in totals.items()]
    assert_same_rows(shared_topic_split(spark, data_dir), expected)


def test_topic_split_routes_valid_records_and_quarantines_malformed_ones(spark, log):
    [line_item] = flatten_line_items(
        [decode(json.dumps(invoice("1", item("A"))), INVOICE_SCHEMA)]
    )
    valid_record = avro_record(line_item)
    malformed_records = [
        None,
        b"",
        valid_record[:-1],
        valid_record + b"\0",
        b"{} {}",
        b"[]",
    ]
    log.send(
        valid_record,
        avro_record([None] * 15),
        b'{"loyalty_points": 3}',
        *malformed_records,
    )
    output = run_replay(start_topic_split, log.stream())
    items_df, notifications_df, quarantine_df = (
        read_output(spark, f"{output}/{name}")
        for name in ("items", "notifications", "quarantine")
    )
    assert_same_rows(items_df.select(items_df.columns[3:-1]), [line_item, [None] * 15])
    assert_same_rows(notifications_df.select("loyalty_points"), [(3,)])
    assert_same_rows(quarantine_df.select("msg_value"), zip(malformed_records))


def test_mixed_batch_is_split_in_one_pass_without_caching(
    spark, log, monkeypatch, capsys
):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df, capsys))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    log.send(avro_record([None] * 15), b"{}", b"neither")
    run_replay(start_topic_split, log.stream())
    assert len(plans) == 1 and "InMemory" not in plans[0]


def test_split_tables_preserve_schema_and_rows_after_empty_batches_and_crash(
    spark, log
):
    def make_message(offset: int, value: bytes | None) -> dict:
        return {"msg_partition": 0, "msg_offset": offset, "msg_value": value}

    replay = Replay(spark, "split")
    log.add([])
    replay.run(start_topic_split, log.stream())
    for name in ("notifications", "items", "quarantine"):
        parquet_df = spark.read.parquet(f"{replay.output}/{name}")
        assert parquet_df.isEmpty()
        assert (
            parquet_df.columns == read_output(spark, f"{replay.output}/{name}").columns
        )

    log.add(
        [
            make_message(0, b"{}"),
            make_message(1, avro_record([None] * 15)),
            make_message(2, None),
        ]
        * 2
    )
    replay.run(start_topic_split, log.stream())
    replay.forget_last_commit()
    log.add([make_message(3, b"")])
    replay.run(start_topic_split, log.stream())
    expected = {
        "notifications": [(0, 0, None, None, None, None, 1)] * 2,
        "items": [(0, 1, None, *[None] * 15, 1)] * 2,
        "quarantine": [(0, 2, None, None, 1)] * 2 + [(0, 3, None, b"", 2)],
    }
    for name, rows in expected.items():
        assert_same_rows(read_output(spark, f"{replay.output}/{name}"), rows)
