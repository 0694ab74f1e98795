"""Test every report against its equivalent SQL, where available, and on empty tables."""

import inspect

import pytest

from flowtally.plans.catalog import get_equivalent_sql, reports
from flowtally.sources.tables import read_table, table_path
from tests.comparison import assert_matches_sql

REPORTS_WITH_SQL = sorted(name for name in reports() if get_equivalent_sql(name))

# These reports return one row per field, job or candidate delay, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "invoice_table_evolution": 16,
    "run_named_jobs": 7,
    "trade_lateness_profile": 7,
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql(
        reports()[name](spark, odd_dir), get_equivalent_sql(name), odd_dir
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        reports()[name](spark, sample_dir), get_equivalent_sql(name), sample_dir
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", sorted(reports()))
def test_report_handles_empty_tables(spark, empty_dir, name):
    assert len(
        reports()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", ["trade_window_totals", "trade_closed_windows"])
def test_report_matches_sql_when_archive_exceeds_batch_size(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("flowtally.sources.tables._BATCH_BYTES_PER_TASK", 1)
    messages = read_table(spark, odd_dir, "trade_messages")
    messages.repartition(3).write.parquet(table_path(str(tmp_path), "trade_messages"))
    assert_matches_sql(
        reports()[name](spark, str(tmp_path)), get_equivalent_sql(name), odd_dir
    )


def test_every_report_has_a_docstring():
    assert [
        name for name, report in reports().items() if not inspect.getdoc(report)
    ] == []
