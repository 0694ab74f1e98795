"""Test cluster-specific conditions: mid-task failures and remote storage that is not mounted."""

from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from flowtally.plans.catalog import get_equivalent_sql, reports
from flowtally.plans.operations.registry import JOBS
from flowtally.session import scoped_settings, get_shuffle_partitions
from flowtally.sources.tables import stream_table
from flowtally.streaming.replay import run_replay
from flowtally.workspace import get_shared_folder
from tests.comparison import assert_matches_sql, assert_same_rows


def fail_first_task_attempt(messages_df: DataFrame) -> DataFrame:
    """Pass messages through unchanged, failing a task's first attempt after it emits some rows."""

    @udf("boolean")
    def inject_failure(offset):
        if offset > 20_000_000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return True

    return messages_df.filter(inject_failure("msg_offset"))


@pytest.mark.parametrize(
    "name, table",
    [
        ("invoice_topic_flatten", "invoice_messages"),
        ("loyalty_notifications", "invoice_messages"),
        ("trade_window_totals", "trade_messages"),
        ("broker_position_alerts", "trade_messages"),
    ],
)
def test_mid_task_failure_does_not_change_output(spark, odd_dir, name, table):
    job = JOBS[name]
    messages_df = stream_table(spark, odd_dir, table)
    retried_df = job.result(
        spark, run_replay(job.start, fail_first_task_attempt(messages_df))
    )
    baseline_df = job.result(spark, run_replay(job.start, messages_df))
    run_specific_cols = ["msg_time", "msg_partition"]
    assert_same_rows(
        retried_df.drop(*run_specific_cols), baseline_df.drop(*run_specific_cols)
    )


@pytest.mark.parametrize(
    "name", ["file_backlog_catchup", "invoice_flatten_restart", "trade_window_upsert"]
)
def test_reports_run_on_remote_shared_storage(spark, odd_dir, name):
    remote_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": "viewfs://remote/shared",
    }
    with scoped_settings(spark, remote_conf):
        result_df = reports()[name](spark, odd_dir)
    assert all(path.startswith("viewfs:") for path in result_df.inputFiles())
    assert_matches_sql(result_df, get_equivalent_sql(name), odd_dir)


def test_cluster_requires_checkpoint_dir_and_scales_shuffle_partitions():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.configure_mock(master="yarn", defaultParallelism=4000)
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert get_shuffle_partitions(mock_spark) == 8000
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
