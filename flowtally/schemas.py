"""Schemas for message payloads and archived tables.

Payloads use the producers' field names (``StoreID``); tables and transformations use the
same names in snake case (``store_id``).
"""

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def snake_case(name: str) -> str:
    """Convert a field name to snake case: ``CustomerCardNo`` becomes ``customer_card_no``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()


def normalize_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Convert field names to unique, sanitized snake-case column names.

    Underscores are appended to a name that is empty or collides with ``taken`` or an earlier name.
    """
    columns = dict.fromkeys(taken)
    num_reserved = len(columns)
    for name in names:
        column = re.sub(r"\W", "_", snake_case(name))
        while not column or column in columns:
            column += "_"
        columns[column] = None
    return list(columns)[num_reserved:]


def to_snake_case_schema(data_type: DataType, taken: Iterable[str] = ()) -> DataType:
    """Recursively convert the field names in ``data_type`` to snake case."""
    if isinstance(data_type, StructType):
        names = normalize_column_names(data_type.names, taken)
        return record(
            **{
                name: to_snake_case_schema(field.dataType)
                for name, field in zip(names, data_type)
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_snake_case_schema(data_type.elementType))
    return data_type


ADDRESS_SCHEMA = record(
    AddressLine=StringType(),
    City=StringType(),
    State=StringType(),
    PinCode=StringType(),
    ContactNumber=StringType(),
)

LINE_ITEM_SCHEMA = record(
    ItemCode=StringType(),
    ItemDescription=StringType(),
    ItemPrice=DoubleType(),
    ItemQty=IntegerType(),
    TotalValue=DoubleType(),
)

INVOICE_SCHEMA = record(
    InvoiceNumber=StringType(),
    CreatedTime=LongType(),
    StoreID=StringType(),
    PosID=StringType(),
    CashierID=StringType(),
    CustomerType=StringType(),
    CustomerCardNo=StringType(),
    TotalAmount=DoubleType(),
    NumberOfItems=IntegerType(),
    PaymentMethod=StringType(),
    CGST=DoubleType(),
    SGST=DoubleType(),
    CESS=DoubleType(),
    DeliveryType=StringType(),
    DeliveryAddress=ADDRESS_SCHEMA,
    InvoiceLineItems=ArrayType(LINE_ITEM_SCHEMA),
)

TRADE_SCHEMA = record(
    CreatedTime=StringType(),
    Type=StringType(),
    Amount=IntegerType(),
    BrokerCode=StringType(),
)

MESSAGE_SCHEMA = record(
    msg_offset=LongType(),
    msg_partition=LongType(),
    msg_topic=StringType(),
    msg_time=TimestampNTZType(),
    msg_time_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

FILE_LINE_SCHEMA = record(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

TEXT_LINE_SCHEMA = record(
    line_id=LongType(), received_at=TimestampNTZType(), line_text=StringType()
)

DAILY_PRICE_SCHEMA = record(
    load_id=LongType(),
    ticker=StringType(),
    price_date=DateType(),
    open_price=DoubleType(),
    high_price=DoubleType(),
    low_price=DoubleType(),
    close_price=DoubleType(),
    adj_close=DoubleType(),
    volume=LongType(),
)

ARCHIVED_TABLE_SCHEMAS = {
    "invoice_messages": MESSAGE_SCHEMA,
    "invoice_pilot_messages": MESSAGE_SCHEMA,
    "trade_messages": MESSAGE_SCHEMA,
    "invoice_file_lines": FILE_LINE_SCHEMA,
    "price_file_lines": FILE_LINE_SCHEMA,
    "invoices": to_snake_case_schema(INVOICE_SCHEMA),
    "daily_prices": DAILY_PRICE_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "documents": record(doc_id=LongType(), text=StringType()),
}
