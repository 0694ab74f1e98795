"""Test that per-batch I/O stays constant as history grows from days to weeks."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowtally.plans.operations.registry import JOBS
from flowtally.streaming.replay import Replay
from flowtally.streaming.supervisor import supervise
from flowtally.streaming.tables import BatchLog
from tests.builders import as_bytes, invoice, trade

DAYS, CYCLE = 33, 4
RESULTS_PER_DAY = {"broker_sessions": 1, "trade_round_trips": 1, "loyalty_balances": 0}


def count_parquet_rows(folder) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in Path(str(folder)).rglob("*.parquet")
    )


@pytest.fixture
def traffic(spark, monkeypatch) -> Counter:
    """Count table rows read and written, keyed by job, I/O direction and compaction cycle."""
    counts = Counter()
    original_read_folders = BatchLog.read_folders
    original_append = BatchLog.append

    def record_io(direction: str, folder) -> None:
        if batch_id := spark.sparkContext.getLocalProperty("streaming.sql.batchId"):
            job_name = next(
                name for name in RESULTS_PER_DAY if f"/{name}-" in str(folder)
            )
            counts[job_name, direction, int(batch_id) // CYCLE] += count_parquet_rows(
                folder
            )

    def instrumented_read(table, folders, *args):
        folders = list(folders)
        for folder in folders:
            record_io("read", folder)
        return original_read_folders(table, folders, *args)

    def instrumented_append(table, df, batch_id, *args):
        original_append(table, df, batch_id, *args)
        record_io("written", table.folder(batch_id))

    monkeypatch.setattr("flowtally.streaming.tables.COMPACT_EVERY", CYCLE)
    monkeypatch.setattr(BatchLog, "read_folders", instrumented_read)
    monkeypatch.setattr(BatchLog, "append", instrumented_append)
    return counts


def test_per_batch_io_stays_constant_as_history_grows(spark, log, traffic, request):
    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(partial(spark.conf.set, conf_key, spark.conf.get(conf_key)))
    spark.conf.set(conf_key, "1")
    for day in range(DAYS):
        noon = datetime(2024, 3, 1, 12) + timedelta(day)
        values = [
            trade("12:00", side) | {"CreatedTime": str(noon)}
            for side in ("BUY", "SELL")
        ]
        values.append(invoice(str(day), CustomerCardNo="card", TotalAmount=5))
        metadata = {"msg_partition": 0, "msg_time": noon}
        log.add(
            metadata | {"msg_offset": offset, "msg_value": as_bytes(value)}
            for offset, value in enumerate(values, start=3 * day)
        )
    replays = {name: Replay(spark, name) for name in RESULTS_PER_DAY}
    starters = {
        name: replay.starter(JOBS[name].start, log.stream())
        for name, replay in replays.items()
    }
    supervise(spark, starters)

    for name, replay in replays.items():
        assert JOBS[name].result(spark, replay.output).count() == (
            RESULTS_PER_DAY[name] * DAYS or 1
        )
        for direction in ("read", "written"):
            rows_per_cycle = {
                traffic[name, direction, cycle] for cycle in range(1, DAYS // CYCLE)
            }
            assert len(rows_per_cycle) == 1 and 0 not in rows_per_cycle, (
                name,
                direction,
                rows_per_cycle,
            )
