"""Generate small archived tables with frequent malformed records, ties and skewed keys.

All data is synthetic, including the deliberately corrupted messages.
"""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from flowtally.plans.prices.records import HEADER_TO_COLUMN, PRICE_COLUMNS
from flowtally.schemas import ARCHIVED_TABLE_SCHEMAS, INVOICE_SCHEMA
from tests.builders import make_arrow_table
from tests.plain_python import decode

MALFORMED_PAYLOADS = [
    "",
    " \t",
    "hello",
    "[]",
    "[{}]",
    "null",
    "7",
    "{}",
    "{} {}",
    '{"a":',
    "{'a': 1}",
]
WORDS = ["the"] * 8 + ["The", "", "", "a\tb", "é", "é", "～", "\U0001f600", "x" * 3000]
PRICE_FILES = [
    "A_2023.csv",
    "a b+c%20.csv",
    "_B.csv",
    ".hidden.csv",
    "Ü=[1]{*}:.csv",
    "C.csv.tmp",
]
INVOICE_FILES = ["0001.json", "0002.json.gz", "0003 late.json", "_0004.json", "ä.json"]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    invoices = [_random_invoice(rng, datetime(2024, 3, 4), days=28) for _ in range(260)]
    history = [_random_invoice(rng, datetime(2023, 9, 4), days=182) for _ in range(400)]
    parsed_history = [
        decode(json.dumps(invoice), INVOICE_SCHEMA) for invoice in history
    ]
    tables = {
        "trade_messages": _random_messages(
            rng, [_random_trade(rng) for _ in range(600)]
        ),
        "invoice_messages": _random_messages(
            rng, [(_random_timestamp(rng), invoice) for invoice in invoices[:160]]
        ),
        "invoice_file_lines": _random_invoice_lines(rng, invoices[120:]),
        "invoices": parsed_history
        + parsed_history[:30]
        + [parsed_history[0]] * 200
        + [{}],
        "price_file_lines": _random_price_lines(rng),
        "daily_prices": [_random_price(rng, load_id) for load_id in range(-5, 700)],
        "text_lines": [_random_text_line(rng, line_id) for line_id in range(300)],
        "documents": list(
            enumerate([None, "", "a\r\nb\rc\n\n a ", *[_random_text(rng)] * 3])
        ),
        "invoice_pilot_messages": _random_messages(
            rng, [_random_pilot_invoice(rng, invoice) for invoice in invoices]
        ),
    }
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(output_dir, dict.fromkeys(ARCHIVED_TABLE_SCHEMAS, []))


def _write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, ARCHIVED_TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _usual_or_edge_case(rng: Random, usual, *edge_cases):
    return usual if rng.random() < 0.85 else rng.choice([None, *edge_cases])


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp that often falls on a window boundary or in the 10 March DST gap."""
    base_time = datetime(
        2024, 3, rng.choice([4, 10, 10, 17, 18, 25]), rng.choice([2, 23])
    )
    return base_time + timedelta(seconds=rng.choice([30, 60, 900]) * rng.randrange(8))


def _random_trade(rng: Random) -> tuple[datetime, dict]:
    event_time = _random_timestamp(rng)
    edge_case_times = [
        event_time.isoformat(),
        "2024-02-30 10:00:00",
        "1969-12-31 23:59:59",
        5,
        "",
    ]
    trade = {
        "CreatedTime": _usual_or_edge_case(
            rng, str(event_time), "2031-01-01 00:00:00", *edge_case_times
        ),
        "Type": _usual_or_edge_case(
            rng, rng.choice(["BUY", "SELL"]), "buy", " SELL", "", "CANCEL"
        ),
        "Amount": _usual_or_edge_case(
            rng, rng.choice([2500, 5000]), -700, 0, 2**31 - 1, 2**31, 1.5, "9"
        ),
        "BrokerCode": _usual_or_edge_case(
            rng, rng.choice(["HOT", "HOT", "B", "C"]), "", "b", 'é"'
        ),
    }
    return (
        event_time + timedelta(seconds=rng.choice([0, 0, 1, 3600, 3601, -1, 200_000])),
        trade,
    )


def _random_pilot_invoice(rng: Random, invoice: dict) -> tuple[datetime, dict]:
    """Return a timestamped invoice with schema drift: fields appear or change type during March."""
    msg_time = _random_timestamp(rng)
    drifted_fields = {
        "Rounded": rng.choice([1, 2.5]),
        "Never": None,
        "Points": 7,
        "a.b `c`": True,
    }
    if msg_time.day > 10:
        drifted_fields |= {
            "Points": rng.choice([8, 0.5, "9", 2**63]),
            "storeID": "s",
            "rescued": [1],
        }
    if msg_time.day > 17:
        drifted_fields |= {
            "a.b `c`": "true",
            "Tip": {"in": "cash"},
            "DeliveryAddress": "Main Street",
        }
    return msg_time, invoice | dict(rng.sample(sorted(drifted_fields.items()), 3))


def _random_item(rng: Random) -> dict | None:
    price = rng.choice([1.005, 12.5, 99.99, 0.0, 0.004, 2e10])
    quantity = rng.choice([1, 1, 2, -1])
    fields = {
        "ItemCode": _usual_or_edge_case(rng, rng.choice("AAABBCDEFGHIJKLMN"), "", "a"),
        "ItemDescription": _usual_or_edge_case(
            rng, "Tea", 'say "hi"\nthere', "茶" * 100
        ),
        "ItemPrice": _usual_or_edge_case(rng, price),
        "ItemQty": _usual_or_edge_case(rng, quantity, "two", 1.5),
        "TotalValue": _usual_or_edge_case(rng, price * quantity, 3.0),
    }
    return _usual_or_edge_case(rng, fields, fields, {})


def _random_invoice(rng: Random, start_date: datetime, days: int) -> dict:
    items = [_random_item(rng) for _ in range(rng.randrange(5))]
    total = rng.choice([12.5, -12.5, 7.5, 100.0, 2e10, 0.0])
    created_at = start_date + timedelta(minutes=15 * rng.randrange(96 * days))
    epoch_ms = int(created_at.replace(tzinfo=timezone.utc).timestamp() * 1000)
    address = {
        "AddressLine": _usual_or_edge_case(rng, "1 Made-up Lane", "a\\b "),
        "City": _usual_or_edge_case(
            rng, rng.choice(["Aville", "Beeton"]), "aville ", ""
        ),
        "State": _usual_or_edge_case(rng, rng.choice(["North", "South"])),
        "PinCode": _usual_or_edge_case(rng, rng.choice(["100", "200"]), 300),
        "ContactNumber": _usual_or_edge_case(rng, f"n{rng.randrange(900)}", "", "0000"),
    }
    fields = {
        "InvoiceNumber": _usual_or_edge_case(
            rng, f"I{rng.randrange(300)}", "", "HOT", "HOT"
        ),
        "CreatedTime": _usual_or_edge_case(
            rng, epoch_ms, epoch_ms // 1000, -1, "today"
        ),
        "StoreID": _usual_or_edge_case(rng, rng.choice(["HOT", "S1", "S2"]), ""),
        "PosID": "P1",
        "CustomerType": _usual_or_edge_case(rng, "NONPRIME", "PRIME", "PRIME", "prime"),
        "CustomerCardNo": _usual_or_edge_case(
            rng, rng.choice(["HOT", f"C{rng.randrange(90)}"]), ""
        ),
        "TotalAmount": _usual_or_edge_case(rng, total, "lots", 40),
        "NumberOfItems": _usual_or_edge_case(rng, len(items), 2**40, 9),
        "PaymentMethod": _usual_or_edge_case(
            rng, rng.choice(["CASH", "CARD", "WALLET"]), "cash"
        ),
        "TaxableAmount": _usual_or_edge_case(rng, total, 5),
        "CGST": _usual_or_edge_case(rng, total * 0.025, 1.0),
        "SGST": _usual_or_edge_case(rng, total * 0.025),
        "CESS": _usual_or_edge_case(rng, total * 0.00125),
        "DeliveryType": _usual_or_edge_case(
            rng, rng.choice(["HOME-DELIVERY", "TAKEAWAY"])
        ),
        "DeliveryAddress": _usual_or_edge_case(rng, address, {}, "nowhere"),
        "InvoiceLineItems": _usual_or_edge_case(rng, items, "none"),
    }
    return {name: value for name, value in fields.items() if rng.random() > 0.02}


def _random_messages(rng: Random, records: list[tuple[datetime, dict]]) -> list[dict]:
    """Serialize records as messages across partitions, adding duplicates and malformed payloads.

    About a third of the messages are duplicates of a single record.
    """
    messages = [(msg_time, json.dumps(record).encode()) for msg_time, record in records]
    malformed = [
        None,
        b'{"Type": "\xff"}',
        *(text.encode() for text in MALFORMED_PAYLOADS),
    ]
    messages += [messages[1]] * (len(messages) // 2) + [
        (_random_timestamp(rng), value) for value in malformed
    ]
    messages.sort(key=lambda message: message[0] + timedelta(minutes=rng.randrange(90)))
    return [
        {
            "msg_offset": 100_000 * position + 7,
            "msg_partition": rng.choice([0, 0, 3, 11]),
            "msg_topic": "topic",
            "msg_time": msg_time,
            "msg_time_type": 1,
            "msg_key": rng.choice([None, b"key"]),
            "msg_value": value,
        }
        for position, (msg_time, value) in enumerate(messages)
    ]


def _random_invoice_lines(rng: Random, invoices: list[dict]) -> list[tuple]:
    texts = [
        json.dumps(invoice, ensure_ascii=False) for invoice in invoices + invoices[:9]
    ]
    lines = enumerate(texts + MALFORMED_PAYLOADS)
    return [(line_id, rng.choice(INVOICE_FILES), text) for line_id, text in lines]


def _random_price(rng: Random, load_id: int) -> dict:
    day = date(2022, 12, 1) + timedelta(days=rng.choice([1, 7]) * rng.randrange(60))
    prices = [round(rng.uniform(20, 30), 3) for _ in PRICE_COLUMNS]
    return {
        "load_id": load_id,
        "ticker": _usual_or_edge_case(
            rng, rng.choice(["HOT", "HOT", "B", "b"]), "", "Ü"
        ),
        "price_date": _usual_or_edge_case(rng, day, day, date(1969, 12, 31)),
        **{
            name: _usual_or_edge_case(rng, price, 0.0, -1.0, 1.005)
            for name, price in zip(PRICE_COLUMNS, prices)
        },
        "volume": _usual_or_edge_case(rng, 1000, 0, 2**33),
    }


def _random_price_lines(rng: Random) -> list[tuple]:
    header = ",".join(HEADER_TO_COLUMN)
    lines = [(name, header) for name in [*PRICE_FILES, "only_header.csv", "clean.csv"]]
    lines += [("clean.csv", "2023-01-02,1,2.5,1,4294967296,,7,CLEAN")] * 2
    for _ in range(300):
        price = _random_price(rng, 0)
        cells = [
            "" if price[name] is None else str(price[name])
            for name in HEADER_TO_COLUMN.values()
        ]
        corrupt_index = rng.randrange(len(cells) * 3)
        if corrupt_index < len(cells):
            edge_cases = [
                "null",
                "n/a",
                '"1,000"',
                "2023-02-30",
                '""',
                f'"{cells[corrupt_index]}"',
            ]
            cells[corrupt_index] = rng.choice(edge_cases)
        text = _usual_or_edge_case(
            rng, ",".join(cells), ",".join(cells[:4]), ",".join([*cells, "x"]), "  "
        )
        lines.append((rng.choice(PRICE_FILES), text or ""))
    return [(line_id, name, text) for line_id, (name, text) in enumerate(lines)]


def _random_text(rng: Random, topic: str = "news") -> str:
    rare_words = [f"w{rng.randrange(400)}" for _ in range(8)]
    return " ".join(rng.choices([*WORDS, *rare_words, topic], k=rng.randrange(20)))


def _random_text_line(rng: Random, line_id: int) -> tuple:
    """Return a text line row. No rows fall on 7 March, and text is always null on 9 March."""
    day = rng.choice([4, 5, 6, 8, 9, 10])
    text = (
        None
        if day == 9
        else _usual_or_edge_case(rng, _random_text(rng, f"topic{day}"), "", " ")
    )
    return line_id, datetime(2024, 3, day, rng.choice([0, 2, 23])), text
