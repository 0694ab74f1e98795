"""Test outgoing JSON and Avro messages against the plain Python reference implementations."""

import json
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.functions.avro import avro_schema, decode_records, encode_records
from flowtally.plans.invoices.messages import (
    invoice_items_avro,
    invoice_publish,
    compute_item_totals,
    start_avro_item_totals,
)
from flowtally.plans.invoices.records import FLAT_ITEM_SCHEMA, explode_line_items
from flowtally.plans.loyalty.notifications import (
    loyalty_notifications,
    start_notifications,
)
from flowtally.schemas import INVOICE_SCHEMA
from flowtally.sources.tables import read_table
from flowtally.streaming.replay import run_replay
from flowtally.streaming.tables import read_output
from tests.builders import invoice, read_stored_rows
from tests.comparison import assert_same_rows
from tests.plain_python import avro_record, decode, flatten_line_items, points

FIELD_TYPES = {"text": "string", "small": "int", "large": "long", "real": "double"}
RECORDS = st.lists(
    st.tuples(
        st.none() | st.text() | st.just("x" * 20_000),
        st.none() | st.integers(-(2**31), 2**31 - 1),
        st.none() | st.integers(-(2**63), 2**63 - 1),
        st.none() | st.floats(allow_nan=False),
    ),
    min_size=1,
)


def read_topic_invoices(data_dir: str) -> list[dict]:
    return [
        decode(row["msg_value"], INVOICE_SCHEMA)
        for row in read_stored_rows(data_dir, "invoice_messages")
    ]


def test_reference_encoder_matches_avro_spec_examples():
    assert (
        avro_record([27, "foo", None, -64, 64]).hex() == "0036"
        "0006666f6f"
        "02"
        "007f"
        "008001"
    )


@given(RECORDS)
@settings(deadline=None, database=None)
def test_avro_encoding_matches_spec_and_round_trips(records):
    arrow_types = [pa.string(), pa.int32(), pa.int64(), pa.float64()]
    encoded = encode_records(
        pa.array(records, pa.struct(zip(FIELD_TYPES, arrow_types))), FIELD_TYPES
    )
    assert encoded.to_pylist() == [avro_record(record) for record in records]
    decoded = decode_records(encoded, FIELD_TYPES).cast(
        pa.struct(zip(FIELD_TYPES, arrow_types))
    )
    assert [tuple(record.values()) for record in decoded.to_pylist()] == records


@given(st.lists(st.none() | st.binary(max_size=40)))
@settings(deadline=None, database=None)
def test_malformed_avro_records_do_not_affect_valid_records(random_payloads):
    valid_record = avro_record(["a", 1, 2, 3.0])
    truncated = [valid_record[:length] for length in range(len(valid_record))]
    decoded = decode_records(
        pa.array([*truncated, *random_payloads, valid_record], pa.binary()), FIELD_TYPES
    ).to_pylist()
    assert decoded[: len(truncated)] == [None] * len(truncated)
    assert decoded[-1] == {"text": b"a", "small": 1, "large": 2, "real": 3.0}


def test_avro_schema_puts_null_second_in_every_union():
    fields = json.loads(avro_schema(FLAT_ITEM_SCHEMA))["fields"]
    assert len(fields) == 15
    assert fields[1] == {"name": "CreatedTime", "type": ["long", "null"]}


def test_every_line_item_is_published_as_avro(spark, data_dir):
    expected = [
        (item[0], avro_record(item).hex())
        for item in flatten_line_items(read_topic_invoices(data_dir))
    ]
    assert_same_rows(invoice_items_avro(spark, data_dir), expected)


def test_avro_item_totals_match_source_invoices(spark, odd_dir, log):
    items = flatten_line_items(read_stored_rows(odd_dir, "invoices"))
    log.send(*map(avro_record, items))
    totals_df = read_output(spark, run_replay(start_avro_item_totals, log.stream()))
    assert_same_rows(
        totals_df,
        compute_item_totals(explode_line_items(read_table(spark, odd_dir, "invoices"))),
    )


def test_every_message_produces_notification_with_loyalty_points(spark, data_dir):
    expected = Counter()
    for record in read_topic_invoices(data_dir):
        values = (
            record["customer_card_no"],
            record["total_amount"],
            points(record["total_amount"]),
        )
        fields = zip(["CustomerCardNo", "TotalAmount", "loyalty_points"], values)
        payload = tuple((name, value) for name, value in fields if value is not None)
        expected[record["invoice_number"], payload, values] += 1
    actual = Counter(
        (key, tuple(json.loads(payload).items()), tuple(values))
        for key, payload, *values in loyalty_notifications(spark, data_dir).collect()
    )
    assert actual == expected


def test_notifications_can_skip_malformed_messages(spark, log):
    log.send("not an invoice", invoice("1", TotalAmount=12.5))
    notifications_df = read_output(
        spark, run_replay(start_notifications, log.stream(), skip_malformed=True)
    )
    expected = [(b"1", b'{"TotalAmount":12.5,"loyalty_points":3}')]
    assert_same_rows(notifications_df.select("msg_key", "msg_value"), expected)


def test_published_invoices_round_trip_to_stored_rows(spark, data_dir):
    published = invoice_publish(spark, data_dir).collect()
    decoded = [decode(row.payload, INVOICE_SCHEMA) for row in published]
    assert Counter(map(repr, decoded)) == Counter(
        map(repr, read_stored_rows(data_dir, "invoices"))
    )
    for row in published:
        fields = json.loads(row.payload)
        items = fields.get("InvoiceLineItems")
        assert "\n" not in row.payload and None not in fields.values()
        assert list(fields) == [name for name in INVOICE_SCHEMA.names if name in fields]
        assert row == (
            fields.get("InvoiceNumber"),
            row.payload,
            len(fields),
            fields.get("TotalAmount"),
            fields.get("DeliveryAddress", {}).get("AddressLine"),
            None if items is None else len(items),
        )
