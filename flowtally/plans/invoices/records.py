"""Helpers for decoding invoices into typed rows and flattening their line items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col
from pyspark.sql.types import DataType, StructType

from flowtally.operators.codec import decode_json
from flowtally.operators.flatten import flatten
from flowtally.schemas import (
    ADDRESS_SCHEMA,
    INVOICE_SCHEMA,
    LINE_ITEM_SCHEMA,
    record,
    snake_case,
)
from flowtally.session import limit_listing_parallelism

HOME_DELIVERY = "HOME-DELIVERY"
INVOICE_COLUMNS = tuple(map(snake_case, INVOICE_SCHEMA.names))

# Invoice and address fields that are denormalized onto each line item.
_INVOICE_FIELDS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
)
_ADDRESS_FIELDS = ("City", "State", "PinCode")

# Invoice columns required to build flattened line items.
ITEM_SOURCE_COLUMNS = (
    *map(snake_case, _INVOICE_FIELDS),
    "delivery_address",
    "invoice_line_items",
)

# Schema of a flattened line item in JSON files and Avro messages.
FLAT_ITEM_SCHEMA = StructType(
    [INVOICE_SCHEMA[name] for name in _INVOICE_FIELDS]
    + [ADDRESS_SCHEMA[name] for name in _ADDRESS_FIELDS]
    + LINE_ITEM_SCHEMA.fields
)


def decode_invoices(
    df: DataFrame,
    columns: Sequence[str] = INVOICE_COLUMNS,
    value_column: str = "msg_value",
) -> DataFrame:
    """Parse only the requested invoice ``columns`` from JSON and add them with the decoder's flags."""
    pruned_schema = StructType(
        [field for field in INVOICE_SCHEMA if snake_case(field.name) in columns]
    )
    return decode_json(df, value_column, pruned_schema)


def explode_line_items(
    invoices: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per line item: the ``keep`` columns, then the 15 ``FLAT_ITEM_SCHEMA`` columns."""
    invoice_columns = [snake_case(name) for name in _INVOICE_FIELDS]
    address_columns = [
        f"delivery_address.{snake_case(name)}" for name in _ADDRESS_FIELDS
    ]
    return flatten(
        invoices, "invoice_line_items", [*keep, *invoice_columns, *address_columns]
    )


def explode_item_fields(
    invoices: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per line item, selecting only ``fields`` to allow nested column pruning."""
    pruned_items = arrays_zip(
        *[col("invoice_line_items")[name].alias(name) for name in fields]
    )
    return flatten(invoices, pruned_items, keep)


def with_wire_names(items: DataFrame) -> DataFrame:
    """Rename line-item columns to the field names that file and message consumers expect."""
    return items.withColumnsRenamed(
        {snake_case(name): name for name in FLAT_ITEM_SCHEMA.names}
    )


def read_item_files(spark: SparkSession, location: str, **extra: DataType) -> DataFrame:
    """Read line items from JSON files, including any ``extra`` fields written with them."""
    schema = StructType([*FLAT_ITEM_SCHEMA, *record(**extra)])
    with limit_listing_parallelism(spark):
        items = spark.read.load(location, "json", schema)
    return items.select(*[col(name).alias(snake_case(name)) for name in schema.names])


def log_date() -> Column:
    """Return the date on which a message was appended to the log."""
    return col("msg_time").cast("date").alias("log_date")
