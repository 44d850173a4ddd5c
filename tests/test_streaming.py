"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.catalog import STREAMING_JOBS
from ledgerloom.sources.incremental import read_current
from ledgerloom.sources.tables import SCHEMAS, read_table, stream_table
from ledgerloom.sql_definitions import sql_definition
from ledgerloom.streaming import alerts, ingest
from ledgerloom.streaming.runner import StreamJob
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_ledger_entry,
    collect_sorted_rows,
    run_sql,
    write_statement_files,
    write_tables,
)

# Maps each job to its streaming source tables and the last table it writes in a batch.
STREAMS = {
    "stream_file_ingest": (["statement_files"], "transactions"),
    "stream_ingest_health": (["bank_rows", "card_rows"], "health"),
    "stream_card_upsert": (["card_rows"], "days"),
    "stream_latest_balance": (["bank_rows"], "balances"),
    "stream_monthly_cash_flow": (["ledger_history"], "months"),
    "stream_sliding_category_spending": (["ledger_history"], "windows"),
    "stream_budget_alerts": (["ledger_history"], "alerts"),
    "stream_unusual_charges": (["card_rows"], "alerts"),
}
NUM_BATCHES = 3
SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture(scope="module")
def complete(spark, tmp_path_factory):
    """Write randomly ordered tables so each batch has late rows, duplicates and partial pulls."""
    return write_edge_case_tables(tmp_path_factory.mktemp("complete"), seed=5)


def write_landing_batch(source_dir, landing_dir, streamed_tables, batch_index):
    """Write one batch of the streamed tables, backdating file mtimes further for each batch."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in streamed_tables:
            path = table_dir / f"delivery-{batch_index}.parquet"
            pq.write_table(table[batch_index::NUM_BATCHES], path)
            mtime = path.stat().st_mtime - batch_index * SECONDS_PER_YEAR
            os.utime(path, (mtime, mtime))
        elif batch_index == 0:
            pq.write_table(table, table_dir / "whole.parquet")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_sql_across_batches_and_restarts(
    spark, complete, tmp_path, stop_at, name
):
    streamed_tables, last_table = STREAMS[name]
    landing_dir = tmp_path / "landing"

    def run_job():
        return STREAMING_JOBS[name](spark, str(landing_dir), str(tmp_path / "out"))

    write_landing_batch(complete, landing_dir, streamed_tables, 0)
    assert_matches_sql(run_job(), landing_dir, name)

    write_landing_batch(complete, landing_dir, streamed_tables, 1)
    for failure_point in ("before", "after"):
        stop_at(f"/{last_table}/v", failure_point)
        with pytest.raises(StreamingQueryException, match=f"stopped {failure_point}"):
            run_job()

    write_landing_batch(complete, landing_dir, streamed_tables, 2)
    result = run_job()
    assert_matches_sql(result, complete, name)
    assert sorted(run_job().inputFiles()) == sorted(result.inputFiles())


def test_alerts_reflect_budget_changes_between_runs(spark, tmp_path, stop_at):
    spending = [
        make_ledger_entry("2024-01-05", 90, "credit"),
        make_ledger_entry("2024-01-09", 60, "credit"),
    ]

    def run_with_budget(amount):
        budget = {"category": "Debit_Card", "budget_month": date(2024, 1, 1)}
        budgets = [budget | {"amount": amount and Decimal(amount)}]
        tables_dir = write_tables(
            tmp_path / "tables", ledger_history=spending, budgets=budgets
        )
        alert_rows = alerts.stream_budget_alerts(
            spark, tables_dir, str(tmp_path / "out")
        ).collect()
        return [(row.budget, row.spend, row.crossed_on.day) for row in alert_rows]

    assert run_with_budget(100) == [(100, 150, 9)]
    assert run_with_budget(150) == []
    assert run_with_budget(50) == [(50, 150, 5)]
    stop_at("/alerts/v", "after")
    with pytest.raises(RuntimeError, match="stopped"):
        run_with_budget(500)
    assert run_with_budget(50) == [(50, 150, 5)]
    assert run_with_budget(None) == []


def test_exponent_overflow_does_not_fail_stream(spark, tmp_path):
    csv_text = 'Date,Withdrawals,Deposits\n"Jul 1, 2024",1e2147483647,5\n'
    tables_dir = write_tables(tmp_path, statement_files=[{"csv_text": csv_text}])
    assert [
        row[3:5]
        for row in collect_sorted_rows(ingest.stream_file_ingest(spark, tables_dir))
    ] == [(None, 5)]


def test_backlog_is_split_into_micro_batches(spark, complete, tmp_path):
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(complete, tmp_path, ["budgets"], batch_index)
    labels = []
    stream_df = stream_table(spark, str(tmp_path), "budgets", bytes_per_batch=1)
    StreamJob(spark, "backlog", None).for_each_batch(
        stream_df, lambda _, label: labels.append(label)
    )
    assert labels == ["batch-0", "batch-1", "batch-2"]


def test_csv_files_are_ingested_incrementally(spark, complete, tmp_path):
    files = read_table(spark, complete, "statement_files").distinct().collect()
    random.Random(0).shuffle(files)
    for subdir, batch_files in [("monday", files[:40]), ("tuesday", files[20:])]:
        write_statement_files(tmp_path / "landing" / subdir, batch_files)
        result = ingest.stream_file_ingest(
            spark, str(tmp_path / "landing"), str(tmp_path / "out")
        )
    assert_matches_sql(result, complete, "stream_file_ingest")

    is_undated = sql_definition("read_date").replace("$1", "date_text") + " IS NULL"
    rejected_sql = f"""SELECT pull_id, row_no, if(corrupt, 'corrupt', 'date')
                   FROM ({sql_definition("load_statement_files")})
                   WHERE institution <> 'card' AND {is_undated}"""
    quarantine_df = read_current(spark, tmp_path / "out/file_ingest/quarantine")
    quarantined_rows = collect_sorted_rows(
        quarantine_df.select("pull_id", "row_no", "reason")
    )
    assert quarantined_rows == collect_sorted_rows(run_sql(complete, rejected_sql))
