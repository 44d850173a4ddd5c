"""Tests for batch job outputs, reruns and recovery after interruption."""

import csv
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.analysis import queries as analysis
from ledgerloom.ledger import queries as ledger_queries
from ledgerloom.ledger.stored import get_ledger_table, read_ledger
from ledgerloom.plans import (
    closing,
    exports,
    full_run,
    ledgers,
    loading,
    refresh,
    routing,
)
from ledgerloom.sources import incremental, indexed_csv
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.tables import read_table
from ledgerloom.statements import queries as statements
from ledgerloom.statements.layouts import LAYOUTS
from tests.support import (
    assert_matches_sql,
    make_card_page,
    make_ledger_entry,
    collect_sorted_rows,
    write_statement_files,
    write_tables,
)


def current(spark, path):
    return Path(Output(spark, path).folder())


def read_current_table(spark, path):
    return spark.read.parquet(str(current(spark, path)))


def read_csv_by_folder(root):
    """Return the distinct headers and each subfolder's ordered records, using Python's CSV reader."""
    headers, records = set(), defaultdict(list)
    for path in sorted(root.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(",".join(header))
        records[str(path.parent.relative_to(root))] += rows
    return headers, dict(records)


def to_csv_fields(values):
    return ["" if value is None else str(value) for value in values]


def format_compact_date(text):
    try:
        return f"{datetime.strptime(text, '%b %d, %Y'):%Y%m%d}"
    except ValueError:
        return "undated"


def read_exported_pulls(spark, export_dir):
    """Return the headers and each pull's records, using the export index and Python's CSV reader."""
    headers, partitions = read_csv_by_folder(export_dir / "records")
    pulls = defaultdict(list)
    for entry in (
        indexed_csv.read_index(spark, str(export_dir)).sort("first_row_no").collect()
    ):
        records = partitions[f"part={entry.part}"][entry.first_record :][
            : entry.record_count
        ]
        pulls[entry.holder_id, entry.account_id, entry.pull_id, entry.label] += records
    return headers, pulls


@pytest.mark.parametrize("institution", LAYOUTS)
def test_export_labels_pulls_and_preserves_row_order(
    spark, medium_tables, tmp_path, institution
):
    result = exports.export_statements(
        spark, medium_tables, tmp_path / "new", institution
    )
    pulls = {}
    for pull_id, _, holder_id, account_id, *values in collect_sorted_rows(result):
        pulls.setdefault((holder_id, account_id, pull_id), []).append(
            to_csv_fields(values)
        )
    expected = {
        (
            *ids,
            f"{format_compact_date(rows[0][0])}_to_{format_compact_date(rows[-1][0])}",
        ): rows
        for ids, rows in pulls.items()
    }
    statement_type = "banking"
    header = "Date,Description,Withdrawals,Deposits,Balance"
    if institution == "card":
        statement_type = "credit"
        header = "Date,Category,Merchant,Amount"
    export_dir = current(
        spark, tmp_path / f"new/{statement_type}/institution={institution}"
    )
    assert read_exported_pulls(spark, export_dir) == ({header}, expected)


@pytest.mark.parametrize("accounts", [3, 6000])
def test_export_layout_is_independent_of_account_count(
    spark, tmp_path, monkeypatch, accounts
):
    monkeypatch.setattr(indexed_csv, "RECORDS_PER_PART", accounts // 2 * 2 + 1)
    pages = [
        {
            "institution": "card",
            "account_id": n,
            "pull_id": n,
            "html": make_card_page(f"a{n}", "b"),
        }
        for n in range(accounts)
    ]
    tables = write_tables(tmp_path / "tables", statement_pages=pages)
    exports.export_card_statements(spark, tables, tmp_path / "out")
    headers, pulls = read_exported_pulls(
        spark, current(spark, tmp_path / "out/credit/institution=card")
    )
    assert headers == {"Date,Category,Merchant,Amount"} and len(pulls) == accounts

    multi_file_account_id = accounts // 2
    account_df = exports.read_exported_account(
        spark, tmp_path / "out", "card", multi_file_account_id
    )
    assert collect_sorted_rows(account_df.select("row_no", "label", "Merchant")) == [
        (0, "20240702_to_20240702", f"a{multi_file_account_id}"),
        (1, "20240702_to_20240702", "b"),
    ]
    assert loading.load_statement_files(spark, tmp_path / "out").count() == 2 * accounts


def test_card_export_reports_skipped_rows(spark, medium_tables, tmp_path):
    exports.export_card_statements(spark, medium_tables, tmp_path)
    audit_df = statements.page_extraction_audit(spark, medium_tables).filter(
        "institution = 'card'"
    )
    skipped_df = read_current_table(spark, tmp_path / "quarantine/skipped_card_rows")
    assert (
        skipped_df.filter("reason = 'cells'").count()
        == audit_df.agg(F.sum("rejected_rows")).first()[0]
    )


def test_rerun_replaces_export_and_supports_account_lookup(spark, tmp_path):
    def export_pages(*pages):
        card_pages = [{"institution": "card", **page} for page in pages]
        tables = write_tables(
            tmp_path / f"tables{len(pages)}", statement_pages=card_pages
        )
        exports.export_statements(spark, tables, tmp_path / "out", "card")

    def read_merchants(*ids):
        account_df = exports.read_exported_account(
            spark, tmp_path / "out", "card", *ids
        )
        return sorted(row.Merchant for row in account_df.collect())

    export_pages({"html": make_card_page("old"), "account_id": 9})
    export_pages(
        {"html": make_card_page("a", "b"), "pull_id": 1},
        {"html": make_card_page("c"), "pull_id": 12},
        {"html": make_card_page("d"), "pull_id": 3, "account_id": 11},
    )
    assert read_merchants(10) == ["a", "b", "c"]
    assert read_merchants(10, 1) == ["a", "b"]
    assert read_merchants(9) == []
    for subdir in ["", "out", "out/credit", "out/credit/institution=card"]:
        assert loading.read_statement_files(spark, tmp_path / subdir).count() == 3
    old_version_dir = tmp_path / "out/credit/institution=card/v000001"
    assert loading.read_statement_files(spark, old_version_dir).first().account_id == 9


def test_separate_export_and_ledger_jobs_match_full_pipeline(
    spark, small_tables, tmp_path
):
    for institution in LAYOUTS:
        exports.export_statements(spark, small_tables, tmp_path / "csv", institution)
    ledgers.build_daily_ledger(spark, tmp_path / "csv", tmp_path / "steps")
    full_run.pages_to_cash_flow(spark, small_tables, tmp_path / "chain")
    stepwise_dir, pipeline_dir = (
        current(spark, tmp_path / name / "ledger") for name in ("steps", "chain")
    )
    assert read_csv_by_folder(stepwise_dir) == read_csv_by_folder(pipeline_dir)


def test_loading_from_directory_matches_table(spark, medium_tables, tmp_path, caplog):
    files = read_table(spark, medium_tables, "statement_files").collect()
    write_statement_files(tmp_path / "files", files)
    result = loading.load_statement_files(spark, tmp_path / "files", tmp_path / "out")
    assert_matches_sql(result, medium_tables, "load_statement_files")

    csv_by_pull = {file.pull_id: file.csv_text for file in files}
    corrupt_records = read_current_table(
        spark, tmp_path / "out/quarantine/corrupt_records"
    ).collect()
    assert len(corrupt_records) == result.filter("corrupt").count() > 0
    for record in corrupt_records:
        assert record.file.endswith(f"pull_id={record.pull_id}.csv")
        assert record.raw_text in csv_by_pull[record.pull_id]
    incomplete_files = read_current_table(
        spark, tmp_path / "out/reports/absent_money_columns"
    ).collect()
    assert incomplete_files
    assert all(
        file.absent_money not in csv_by_pull[file.pull_id].split("\n")[0]
        for file in incomplete_files
    )
    assert f"absent_money_columns: {len(incomplete_files)} rows" in caplog.text


def test_single_household_does_not_require_ids(spark, tmp_path):
    # Both statements are synthetic test data.
    (tmp_path / "in/institution=card").mkdir(parents=True)
    (tmp_path / "in/my chequing.csv").write_text(
        'Date,Description,Withdrawals,Deposits\n"Jul 1, 2024",Rent,"$1,200.00",\nPending,Tea,3,\n'
    )
    (tmp_path / "in/institution=card/july.csv").write_text(
        'Date,Category,Merchant,Amount\n"Jul 3, 2024",Dining,Cafe,$4.00\n'
    )
    assert collect_sorted_rows(
        ledgers.build_daily_ledger(spark, tmp_path / "in", tmp_path / "out")
    ) == [
        (0, date(2024, 7, 1), "Rent", 1200, "withdraw", "Debit_Card", 2024, 7),
        (0, date(2024, 7, 2), "No Transaction", 0, "None", "None", 2024, 7),
        (0, date(2024, 7, 3), "Cafe", 4, "credit", "Dining", 2024, 7),
    ]
    unparseable_df = read_current_table(
        spark, tmp_path / "out" / ledgers.UNREADABLE_ROWS
    )
    assert collect_sorted_rows(unparseable_df.select("reason", "bad_text")) == [
        ("date", "Pending")
    ]


def test_fallback_date_formats_are_parsed_when_enabled(spark, tmp_path):
    csv_text = "Date,Amount\n2024-07-01,1\n2 Jul 2024,2\n7/3/2024,3\nPending,4\n"
    tables = write_tables(
        tmp_path, statement_files=[{"institution": "card", "csv_text": csv_text}]
    )
    assert ledgers.build_daily_ledger(spark, tables).isEmpty()
    result = ledgers.build_daily_ledger(spark, tables, rescue_dates=True)
    assert [(row[1].day, row[3]) for row in collect_sorted_rows(result)] == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_analyses_read_ledgers_written_by_jobs(spark, small_tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="ledger"):
        analysis.monthly_cash_flow(spark, tmp_path)
    cash_flow_df = full_run.pages_to_cash_flow(spark, small_tables, tmp_path / "chain")
    assert collect_sorted_rows(
        analysis.monthly_cash_flow(spark, tmp_path / "chain")
    ) == collect_sorted_rows(cash_flow_df)

    merged_df = refresh.monthly_ledger_refresh(
        spark, small_tables, tmp_path / "refresh"
    )
    ledger_df = read_ledger(spark, tmp_path / "refresh")
    assert ledger_df.dtypes == read_ledger(spark, small_tables).dtypes
    assert collect_sorted_rows(
        ledger_df.drop("entry_id", "account_id")
    ) == collect_sorted_rows(merged_df.drop("origin"))
    assert ledger_df.select("entry_id").distinct().count() == merged_df.count()


def test_close_is_idempotent_and_analyses_run_standalone(spark, small_tables, tmp_path):
    input_dirs = {}
    for name in ["ledger_history", "budgets", "accounts", "bank_rows", "card_rows"]:
        input_dir = input_dirs[name] = tmp_path / (
            "statements" if name.endswith("rows") else name
        )
        input_dir.mkdir(exist_ok=True)
        (input_dir / f"{name}.parquet").symlink_to(f"{small_tables}/{name}.parquet")
    *table_dirs, statement_dir, _ = input_dirs.values()
    output_dir = tmp_path / "out"

    first_result = closing.monthly_close(spark, statement_dir, output_dir, *table_dirs)
    assert_matches_sql(first_result, small_tables, "monthly_close")
    ledger_rows = collect_sorted_rows(read_ledger(spark, output_dir))
    assert collect_sorted_rows(
        closing.monthly_close(spark, statement_dir, output_dir, *table_dirs)
    ) == collect_sorted_rows(first_result)
    assert collect_sorted_rows(read_ledger(spark, output_dir)) == ledger_rows
    assert collect_sorted_rows(
        closing.analyse_ledger(spark, output_dir, *table_dirs[1:])
    ) == collect_sorted_rows(first_result)
    transfers_df = read_current_table(spark, output_dir / "analyses/own_transfers")
    assert collect_sorted_rows(transfers_df) == collect_sorted_rows(
        ledger_queries.own_transfers(spark, output_dir)
    )


def test_rejects_ledger_without_account_id(spark, small_tables, tmp_path):
    incomplete_df = read_ledger(spark, small_tables).drop("account_id")
    incomplete_df.write.parquet(f"{tmp_path}/tables/ledger_history.parquet")
    with pytest.raises(ValueError, match="lacks the columns account_id"):
        closing.monthly_close(spark, small_tables, ledger_dir=tmp_path / "tables")
    Output(spark, tmp_path / "old/ledger").publish(
        incomplete_df.write.options(header=True).csv
    )
    with pytest.raises(ValueError, match="lacks the columns account_id"):
        ledger_queries.own_transfers(spark, tmp_path / "old")


def test_signed_ledger_is_written_sorted_with_type_report(
    spark, small_tables, tmp_path
):
    result = ledgers.build_signed_ledger(spark, small_tables, tmp_path)
    headers, records = read_csv_by_folder(current(spark, tmp_path / "ledger"))
    assert headers == {",".join([*result.columns, "account_id", "entry_id"])}
    assert [record[:-2] for record in records["."]] == [
        to_csv_fields(row) for row in collect_sorted_rows(result)
    ]
    assert [int(record[-1]) for record in records["."]] == list(range(result.count()))
    type_counts_df = read_current_table(
        spark, tmp_path / "reports/transaction_types"
    ).drop("known")
    assert collect_sorted_rows(type_counts_df) == collect_sorted_rows(
        result.groupBy("txn_type").count()
    )


def test_every_row_is_either_accepted_or_quarantined(spark, small_tables, tmp_path):
    quarantined_df = loading.quarantine_rows(spark, small_tables, tmp_path)
    checked_df = read_current_table(spark, tmp_path / "checked_rows")
    for statement_type in ("bank", "card"):
        input_df = read_table(spark, small_tables, f"{statement_type}_rows")
        output_df = checked_df.filter(F.col("statement") == statement_type).select(
            *input_df.columns
        )
        assert collect_sorted_rows(output_df) == collect_sorted_rows(
            input_df.distinct()
        )
    accepted_df = spark.read.parquet(
        str(current(spark, tmp_path / "checked_rows") / "verdict=accepted")
    )
    assert (
        accepted_df.count()
        == checked_df.count() - quarantined_df.count()
        < checked_df.count()
    )


def test_routing_separates_accounts_with_colliding_names(spark, tmp_path):
    account_names = {10: "My Card", 11: "My/Card", 12: None, 13: "Unused"}
    tables = write_tables(
        tmp_path / "tables",
        accounts=[
            {
                "account_id": account_id,
                "account_name": name,
                "account_type": name and "credit",
            }
            for account_id, name in account_names.items()
        ],
        card_rows=[
            {"account_id": account_id, "merchant": "a\nb"}
            for account_id in (10, 11, 11, 99)
        ],
        bank_rows=[{"account_id": 12, "row_no": 0}] * 2,
    )
    manifest = (
        routing.route_accounts(spark, tables, tmp_path / "out")
        .sort("account_id")
        .collect()
    )
    assert [(row.name_clash, row.row_count) for row in manifest] == [
        (True, 1),
        (True, 2),
        (False, 1),
        (False, 0),
    ]
    for account in manifest:
        rows = routing.read_routed_account(
            spark, tmp_path / "out", account.account_id
        ).collect()
        destinations = [(row.folder, row.safe_name) for row in rows]
        assert destinations == [(account.folder, account.safe_name)] * account.row_count


def test_cleaning_reports_missing_money_column(spark, small_tables, tmp_path, caplog):
    incomplete_df = read_table(spark, small_tables, "bank_rows").drop("balance")
    incomplete_df.write.parquet(f"{tmp_path}/bank_rows.parquet")
    result = statements.clean_bank_statement(spark, str(tmp_path))
    balances = collect_sorted_rows(result.select("institution", "balance").distinct())
    assert balances == [("bank_a", None), ("bank_b", 0)]
    assert "lack the money columns balance" in caplog.text


@pytest.mark.parametrize("output", ["parsed_pages", "institution=card", "/ledger/"])
def test_pipeline_resumes_after_interruption(
    spark, small_tables, tmp_path, stop_at, output
):
    def find_completion_markers(run_dir):
        return {str(path.relative_to(run_dir)) for path in run_dir.rglob("_COMPLETE")}

    baseline_dir = tmp_path / "unbroken"
    resumed_dir = tmp_path / "stopped"
    expected = full_run.pages_to_cash_flow(spark, small_tables, baseline_dir)
    stop_at(output)
    with pytest.raises(RuntimeError, match="stopped"):
        full_run.pages_to_cash_flow(spark, small_tables, resumed_dir)
    assert collect_sorted_rows(
        full_run.pages_to_cash_flow(spark, small_tables, resumed_dir)
    ) == collect_sorted_rows(expected)

    assert len(find_completion_markers(resumed_dir)) == len(
        find_completion_markers(baseline_dir)
    )
    for name in (
        marker.rsplit("/", 2)[0] for marker in find_completion_markers(baseline_dir)
    ):
        expected_dir, actual_dir = (
            current(spark, run_dir / name) for run_dir in (baseline_dir, resumed_dir)
        )
        assert read_csv_by_folder(expected_dir) == read_csv_by_folder(actual_dir)
        if any(expected_dir.glob("*.parquet")):
            expected_df, actual_df = (
                spark.read.parquet(str(path)) for path in (expected_dir, actual_dir)
            )
            assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_pipeline_recomputes_when_input_pages_change(spark, tmp_path):
    for merchants in (["a"], ["a", "b", "c"]):
        pages = [{"institution": "card", "html": make_card_page(*merchants)}]
        tables = write_tables(tmp_path / "tables", statement_pages=pages)
        result = full_run.pages_to_cash_flow(spark, tables, tmp_path / "out")
        assert result.first().transaction_count == len(merchants)


def test_interrupted_refresh_preserves_existing_ledger(
    spark, small_tables, tmp_path, stop_at
):
    stop_at("ledger_table/v000002")
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.monthly_ledger_refresh(spark, small_tables, tmp_path)
    committed_df = get_ledger_table(spark, tmp_path).read()
    assert committed_df.filter("origin = 'new'").isEmpty()
    original_df = read_ledger(spark, small_tables)
    assert (
        committed_df.agg(F.sum("amount")).first()
        == original_df.agg(F.sum("amount")).first()
    )

    for _ in range(2):
        result = refresh.monthly_ledger_refresh(spark, small_tables, tmp_path)
        assert_matches_sql(result, small_tables, "monthly_ledger_refresh")
    assert not read_current_table(spark, tmp_path / ledgers.UNREADABLE_ROWS).isEmpty()


def test_successive_refreshes_merge_incrementally(spark, tmp_path):
    def run_refresh(name, *days, history=()):
        rows = [
            {"date_text": f"Jan {day}, 2024", "merchant": name, "amount": "1"}
            for day in days
        ]
        tables = write_tables(tmp_path / name, card_rows=rows, ledger_history=history)
        return refresh.monthly_ledger_refresh(spark, tables, tmp_path / "out")

    history = [
        make_ledger_entry("2024-01-03", 9, description="old"),
        make_ledger_entry("2024-01-20", 0, None),
    ]
    run_refresh("first", 6, 8, history=history)
    result = run_refresh("second", 1, 4, 8)
    assert [row[2] for row in collect_sorted_rows(result)] == [
        *["second", "No Transaction", "old", "second"],
        *["No Transaction", "first", "No Transaction", "second"],
    ]


def test_returning_holder_does_not_rewrite_old_partitions(spark, tmp_path):
    history = [
        make_ledger_entry("2023-01-10", 9),
        make_ledger_entry("2023-02-10", 9, holder_id=2),
    ]
    rows = [{"date_text": "Mar 2, 2023", "amount": "1"}]
    tables = write_tables(tmp_path / "tables", card_rows=rows, ledger_history=history)
    result = refresh.monthly_ledger_refresh(spark, tables, tmp_path / "out")
    assert_matches_sql(result, tables, "monthly_ledger_refresh")
    partitions = get_ledger_table(spark, tmp_path / "out").output.current().parts
    assert {"v000001/part=202301", "v000001/part=202302"} <= set(partitions)


def test_close_writes_large_month_partitions_once(spark, tmp_path, monkeypatch):
    holder_ids = [*range(-1, 40), 2**35, 2**63 - 1]
    history = [
        make_ledger_entry(date(2023, month, 10), 9, holder_id=holder_id)
        for month in (1, 2)
        for holder_id in holder_ids
    ]
    account_amount_cols = [(12, "withdrawals"), (11, "withdrawals"), (12, "deposits")]
    rows = [
        {
            "holder_id": holder_id,
            "account_id": account_id,
            "balance": str(account_id),
            amount_col: "5",
        }
        for holder_id in holder_ids
        for account_id, amount_col in account_amount_cols
    ]
    rows = [{**row, "date_text": "Mar 31, 2023"} for row in rows]
    tables = write_tables(tmp_path / "tables", bank_rows=rows, ledger_history=history)
    monkeypatch.setattr(incremental, "BUCKET_BYTES", 6000)
    result = closing.monthly_close(spark, tables, tmp_path / "out")
    assert_matches_sql(result, tables, "monthly_close")
    assert result.agg(F.sum("transfer_total")).first()[0] == 5 * len(holder_ids)

    table = get_ledger_table(spark, tmp_path / "out")
    assert table.read().select("entry_id").distinct().count() == table.read().count()
    assert table.output.current().parts == [
        *["v000001/part=202301", "v000001/part=202302"],
        *["v000002/part=202302", "v000002/part=202303"],
    ]


def test_initial_close_scans_stored_ledger_twice(spark, tmp_path, monkeypatch):
    history = [make_ledger_entry("2024-01-03", 9), make_ledger_entry("2024-02-06", 9)]
    tables = write_tables(tmp_path, ledger_history=history)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    ledger_df = read_ledger(spark, tables).filter(count_row.asNondeterministic()())
    monkeypatch.setattr(refresh, "read_complete_ledger", lambda *_: ledger_df)
    assert_matches_sql(closing.monthly_close(spark, tables), tables, "monthly_close")
    assert rows_read.value == 2 * len(history)


# Synthetic data with nulls, a duplicate row, and stale filler rows outside the stored date range.
EDGE_CASE_LEDGER = [
    *[make_ledger_entry("2024-01-31", 9, entry_id=-1)] * 2,
    make_ledger_entry("2024-02-02", 9, entry_id=None),
    make_ledger_entry("2024-01-05", 0, None, entry_id=0),
    make_ledger_entry("2024-01-05", 0, "None", entry_id=2**48, holder_id=2),
    make_ledger_entry("2024-01-05", 9, entry_id=3 * 2**48, holder_id=None),
    make_ledger_entry(None, 9, entry_id=1),
    {**make_ledger_entry("2024-01-07", 0, None, entry_id=2), "amount": None},
]


@pytest.mark.parametrize(
    ("history", "filled_days", "free_stretch"),
    [
        ([], [], 0),
        ([make_ledger_entry("2024-01-05", 0, None)], [], 1),
        (EDGE_CASE_LEDGER, [1, 3, 4], 2),
    ],
    ids=["empty", "only_fillers", "odd_rows"],
)
def test_table_initialises_from_edge_case_ledgers(
    spark, tmp_path, history, filled_days, free_stretch
):
    rows = [
        {"date_text": "Feb 5, 2024", "holder_id": n, "account_id": n} for n in (1, 2)
    ]
    tables = write_tables(tmp_path / "tables", card_rows=rows, ledger_history=history)
    refresh.monthly_ledger_refresh(spark, tables, tmp_path / "out")
    added_df = (
        get_ledger_table(spark, tmp_path / "out").read().filter("origin != 'stored'")
    )
    filler_df = added_df.filter("origin = 'filler'").select("holder_id", "txn_date")
    assert collect_sorted_rows(filler_df) == [
        (1, date(2024, 2, day)) for day in filled_days
    ]
    assert {row.entry_id >> 48 for row in added_df.collect()} == {free_stretch}


def test_ledger_files_are_sorted_by_transaction_type(spark, tmp_path):
    txn_types = ["withdraw", None, "credit", "deposits"] * 2
    history = [
        make_ledger_entry(date(2024, month, 3), 9, txn_type, entry_id=1)
        for month in (1, 2)
        for txn_type in txn_types
    ]
    rows = [{"date_text": "Feb 6, 2024", "amount": "1"}]
    tables = write_tables(tmp_path / "tables", card_rows=rows, ledger_history=history)
    result = refresh.monthly_ledger_refresh(spark, tables, tmp_path / "out")
    assert_matches_sql(result, tables, "monthly_ledger_refresh")
    files = (tmp_path / "out/ledger_table").rglob("*.parquet")
    types_by_file = [
        [txn_type or "" for txn_type in pq.read_table(file)["txn_type"].to_pylist()]
        for file in files
    ]
    assert types_by_file and types_by_file == [sorted(types) for types in types_by_file]
