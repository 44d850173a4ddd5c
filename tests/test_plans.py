"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from ledgerloom.catalog import JOBS, QUERIES
from ledgerloom.session import changed_settings

SINGLE_SCAN_QUERIES = [
    "monthly_cash_flow",
    "rolling_daily_trend",
    "seasonality",
    "recurring_payments",
    "average_by_type",
    "peer_spending_rank",
    "clipped_spend_baseline",
    "payee_spelling_groups",
    "holder_segments",
    "forecast_monthly_spending",
    "frequent_payees",
    "balance_reconciliation",
    "merge_card_pulls",
    "page_extraction_audit",
]


@pytest.fixture
def plan_of(spark, small_tables, monkeypatch, capsys):
    """Return a function that captures a query's executed, checkpoint and write plans as text."""
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def checkpoint_with_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain()
        return checkpointed_df

    def write_with_explain(df):
        df.explain()
        return original_write(df)

    def capture_plans(name):
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with changed_settings(spark, large_table_conf):
            result = (QUERIES | JOBS)[name](spark, small_tables)
            result.collect()
            result.explain()
        plans = capsys.readouterr().out.split("== Physical Plan ==")
        return "".join(plan.split("\n+- == Initial Plan ==")[0] for plan in plans)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_explain)
    monkeypatch.setattr(df_class, "write", property(write_with_explain))
    return capture_plans


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_no_forced_broadcast_cross_join_global_window_or_python_udf(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    assert not re.search(r"Window \[.*(\n.*){1,4}SinglePartition", plan)
    assert ("InArrow" in plan) == (name == "seasonal_decomposition")
    if name in SINGLE_SCAN_QUERIES:
        assert plan.count("FileScan") == 1


@pytest.mark.parametrize("name", JOBS)
def test_job_has_no_forced_broadcast_cross_join_global_window_or_python_udf(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InArrow", plan)
    assert not re.search(r"Window \[.*(\n.*){1,4}SinglePartition", plan)


def test_first_monthly_close_skips_date_bounds_scan(plan_of):
    bounds_scan_pattern = (
        r"FileScan.*ledger_table.*ReadSchema: struct<holder_id:bigint,txn_date:date>"
    )
    assert not re.search(bounds_scan_pattern, plan_of("monthly_close"))


def test_debt_aging_shuffles_unskewed_cards_once(plan_of):
    plan = plan_of("card_debt_aging")
    assert plan.count("Exchange hashpartitioning(account_id") == 1
    assert "Join" not in plan


def test_net_spending_does_not_join_on_entry_id(plan_of):
    assert not re.search(r"Join \[entry_id", plan_of("net_spending_by_category"))


@pytest.mark.parametrize("name", ["approx_spend_quantiles", "approx_distinct_counts"])
def test_sketches_use_two_stage_aggregation(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 2


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    scan = re.search("FileScan.*", plan_of("spending_by_category"))[0]
    assert (
        "struct<holder_id:bigint,amount:decimal(18,2),txn_type:string,category:string>"
        in scan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(txn_type,withdraw\)", scan)


@pytest.mark.parametrize("name", ["top_payees", "first_ledger_rows", "own_transfers"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_html_is_not_a_shuffle_key(plan_of):
    assert not re.search("hashpartitioning.*html", plan_of("page_extraction_audit"))
