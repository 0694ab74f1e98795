"""Builders for small test inputs. All invoices, cards, trades and prices are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtally.schemas import MESSAGE_SCHEMA
from flowtally.sources.tables import stream_parquet

TEST_DATE = "2024-03-04"


def at_time(time_str: str) -> datetime:
    """Return the datetime for the given time of day on ``TEST_DATE``."""
    return datetime.fromisoformat(f"{TEST_DATE} {time_str}")


def trade(
    time_str: str, side: str | None = "BUY", amount=100, broker: str | None = "ABC"
) -> dict:
    return {
        "CreatedTime": str(at_time(time_str)),
        "Type": side,
        "Amount": amount,
        "BrokerCode": broker,
    }


def item(code: str | None, quantity: int = 1, price: float = 10.0) -> dict:
    total = quantity * price
    return {
        "ItemCode": code,
        "ItemPrice": price,
        "ItemQty": quantity,
        "TotalValue": total,
    }


def invoice(number: str | None, *items: dict | None, **fields) -> dict:
    return {"InvoiceNumber": number, "InvoiceLineItems": list(items), **fields}


def as_bytes(value: dict | str | bytes | None) -> bytes | None:
    if isinstance(value, dict):
        value = json.dumps(value)
    return value.encode() if isinstance(value, str) else value


def make_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def explain_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


class ParquetLog:
    """A Parquet streaming source read one file per batch, using the message schema by default."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = MESSAGE_SCHEMA
    ):
        folder.mkdir()
        self.location = str(folder)
        self._spark = spark
        self._schema = schema
        self._files = 0
        self._offset = 0

    def add(self, rows: Iterable[dict]) -> None:
        self._files += 1
        staging_path = f"{self.location}/.draft"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        os.utime(staging_path, (1_700_000_000 + self._files,) * 2)
        os.replace(staging_path, f"{self.location}/{self._files}.parquet")

    def send(
        self,
        *values: dict | str | bytes | None,
        logged: str = "23:00",
        partition: int = 0,
    ) -> None:
        """Append one batch of messages with increasing timestamps, starting at ``logged``."""
        offsets = range(self._offset, self._offset + len(values))
        self._offset = offsets.stop
        self.add(
            {
                "msg_partition": partition,
                "msg_offset": offset,
                "msg_time": at_time(logged)
                + timedelta(microseconds=offset - offsets.start),
                "msg_value": as_bytes(value),
            }
            for offset, value in zip(offsets, values)
        )

    def stream(self) -> DataFrame:
        return stream_parquet(
            self._spark, self.location, self._schema, files_per_batch=1
        )
