"""Tests for the command-line interface."""

import pytest

from ledgerloom.catalog import JOBS, QUERIES
from ledgerloom.cli import main
from tests.support import assert_matches_sql


def test_list_shows_all_queries_and_jobs(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in QUERIES | JOBS)


def test_run_prints_or_writes_query_result(spark, small_tables, tmp_path, capsys):
    command = ["run", "distinct_types", "--input", small_tables]
    main(command)
    assert "withdraw" in capsys.readouterr().out

    main([*command, "--output", str(tmp_path)])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_matches_sql(output_df, small_tables, "distinct_types")

    main([*command, "--output", str(tmp_path), "--format", "csv"])
    assert (
        next(tmp_path.glob("v000002/*.csv"))
        .read_text()
        .startswith("txn_type,row_count,known\n")
    )


def test_job_writes_to_output_directory(spark, small_tables, tmp_path):
    main(
        [
            "run",
            "ledger_csv_handoff",
            "--input",
            small_tables,
            "--output",
            str(tmp_path),
        ]
    )
    assert any(tmp_path.glob("handoff/v000001/*.csv"))


@pytest.mark.parametrize(
    ("name", "message"),
    [("nonsense", "no query or job"), ("route_accounts", "needs --output")],
)
def test_invalid_arguments_exit_with_error_message(capsys, name, message):
    with pytest.raises(SystemExit):
        main(["run", name, "--input", "tables"])
    assert message in capsys.readouterr().err
