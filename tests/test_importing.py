"""Tests for importing directories of statement files. All statements are synthetic."""

import json

import pytest

from ledgerloom.ledger.stored import read_ledger
from ledgerloom.plans.importing import import_statement_folders
from ledgerloom.plans.ledgers import build_daily_ledger
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.tables import read_table
from tests.support import collect_sorted_rows

BANK_CSV = (
    'Date,Description,Withdrawals\n"Jul 1, 2024",Rent,-900\nPending,Tea,3\ntoo,few\n'
)
CARD_CSV = 'Date,Merchant,Amount\n"Jul 2, 2024",Cafe,4\n'


def write_import_files(base_dir, file_contents, rules):
    for name, text in file_contents.items():
        path = base_dir / "my files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    settings_path = base_dir / "settings.json"
    settings_path.write_text(
        json.dumps({"input": "my files", "output": "out", "files": rules})
    )
    return str(settings_path)


@pytest.fixture(scope="module")
def from_table(spark, small_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("from_table")
    summary_df = import_statement_folders(spark, small_tables, output_dir)
    return collect_sorted_rows(
        summary_df.filter("status != 'unmapped'")
    ), collect_sorted_rows(read_ledger(spark, output_dir))


@pytest.mark.parametrize("is_tree", [True, False])
def test_nested_and_flat_directory_imports_match_table_import(
    spark, small_tables, from_table, tmp_path, is_tree
):
    files_df = read_table(spark, small_tables, "statement_files").drop(
        "holder_id", "institution"
    )
    files_df = files_df.join(
        read_table(spark, small_tables, "accounts"), "account_id"
    ).distinct()
    file_contents, rules = {}, []
    for file in files_df.selectExpr("*", "string(pulled_at) AS moment").collect():
        kind = "credit" if file.account_type == "credit" else "banking"
        name = f"{kind}/{file.pull_id}.csv" if is_tree else f"{file.pull_id}.csv"
        file_contents[name] = file.csv_text or ""
        ids = {
            column: file[column]
            for column in ("institution", "holder_id", "account_id", "pull_id")
        }
        rule = {
            "path": name,
            "pulled_at": file.moment,
            "kind": None if is_tree else kind,
        }
        rules.append(ids | rule)
    summary_df = import_statement_folders(
        spark, write_import_files(tmp_path, file_contents, rules)
    )
    assert (
        collect_sorted_rows(summary_df),
        collect_sorted_rows(read_ledger(spark, tmp_path / "out")),
    ) == from_table


def test_import_uses_longest_prefix_rule_and_reports_all_errors(spark, tmp_path):
    file_contents = {
        "Joint/july.CSV": BANK_CSV,
        "Joint/july copy.csv": BANK_CSV,
        "Joint/nothing.csv": "",
        "Joint/Gold+Card 5%_july.csv": CARD_CSV,
        "Joint/misplaced.csv": CARD_CSV,
        "Jointly.csv": BANK_CSV,
    }
    base_rule = {"holder_id": 1, "institution": "bank_b"}
    rules = [
        base_rule | {"path": "Joint/", "account_id": 10},
        base_rule | {"path": "Joint/Gold+Card 5%", "account_id": 11, "kind": "credit"},
    ]
    summary_df = import_statement_folders(
        spark, write_import_files(tmp_path, file_contents, rules)
    )
    assert collect_sorted_rows(
        summary_df.drop("pull_id", "holder_id", "institution", "total_income")
    ) == [
        (None, None, "unmapped", 3, 3, 0, 0, 0),
        (10, "banking", "empty", 0, 0, 0, 0, 0),
        (10, "banking", "loaded", 3, 2, 0, 1, -900),
        (10, "banking", "loaded", 3, 2, 1, 0, 0),
        (10, "banking", "wrong_columns", 1, 1, 0, 0, 0),
        (11, "credit", "loaded", 1, 0, 0, 1, -4),
    ]

    def count_output_rows(output_name, group_column):
        output_df = spark.read.parquet(
            Output(spark, tmp_path / "out" / output_name).folder()
        )
        return dict(collect_sorted_rows(output_df.groupBy(group_column).count()))

    not_loaded_counts = count_output_rows("reports/files_not_loaded", "status")
    assert not_loaded_counts == dict(empty=1, unmapped=1, wrong_columns=1)
    rejected_counts = count_output_rows("quarantine/rejected_records", "reason")
    assert rejected_counts == dict(corrupt=2, date=2, unmapped=3, wrong_columns=1)
    ledger_df = read_ledger(spark, tmp_path / "out")
    assert collect_sorted_rows(ledger_df.select("account_id", "amount")) == [
        (10, 900),
        (11, 4),
    ]


def test_incomplete_rule_raises_error_listing_missing_fields(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks institution, holder_id"):
        import_statement_folders(
            spark, write_import_files(tmp_path, {}, [{"path": "", "account_id": 1}])
        )


def test_statement_kind_is_inferred_from_directory_without_settings(spark, tmp_path):
    write_import_files(
        tmp_path, {"credit/a.CSV": CARD_CSV, "banking/v202407/b.csv": BANK_CSV}, []
    )
    ledger_df = build_daily_ledger(spark, tmp_path / "my files")
    assert collect_sorted_rows(ledger_df.select("description", "txn_type")) == [
        ("Cafe", "credit"),
        ("Rent", "withdraw"),
    ]
