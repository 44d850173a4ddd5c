"""Check sketch estimates against exact results, within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerloom.analysis import estimates, queries
from ledgerloom.sql_definitions import sql_definition
from tests.awkward_tables import write_edge_case_tables
from tests.support import make_ledger_entry, make_input_df, collect_sorted_rows, run_sql

SPENDING_SUBQUERY = f"({sql_definition('spending_rows')})"


@pytest.fixture(scope="module", params=["realistic", "awkward", "crowded"])
def data_dir(request, spark, large_tables, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "realistic":
        return large_tables
    if request.param == "awkward":
        return write_edge_case_tables(tmp_dir)
    # A single group whose cardinality far exceeds the capacity of every sketch.
    skewed_payee_expr = "int(pow(pmod(hash(id), 9973) / 9973, 3) * 900)"
    spark.range(400_000).selectExpr(
        "id AS entry_id",
        "id % 90000 AS holder_id",
        "DATE '2023-01-05' AS txn_date",
        f"'payee ' || if(id % 2 = 0, id, {skewed_payee_expr}) AS description",
        "CAST(pmod(hash(id, 1), 9999991) / 100 AS DECIMAL(18, 2)) AS amount",
        "'credit' AS txn_type",
        "'Pets' AS category",
    ).write.parquet(f"{tmp_dir}/ledger_history.parquet")
    return str(tmp_dir)


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sql = f"SELECT category, month_start, list(spend ORDER BY spend) FROM {SPENDING_SUBQUERY} GROUP BY ALL"
    exact = collect_sorted_rows(run_sql(data_dir, sql))
    estimated = collect_sorted_rows(queries.approx_spend_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [(*row[:2], len(row[2])) for row in exact]
    for (*_, spends), (_, _, count, *values) in zip(exact, estimated):
        assert values == sorted(values)
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            min_rank = bisect_left(spends, value) + 1
            max_rank = bisect_right(spends, value)
            assert min_rank <= max_rank
            assert (
                max(min_rank - quantile * count, quantile * count - max_rank)
                <= 0.001 * count + 1
            )


def test_quantiles_preserve_precision_of_max_amount(spark):
    max_amount = Decimal("9999999999999999.99")
    ledger_df = make_input_df(
        spark, "ledger_history", [make_ledger_entry("2023-01-01", max_amount)]
    )
    assert (
        collect_sorted_rows(estimates.estimate_spend_quantiles(ledger_df))[0][3:]
        == (max_amount,) * 3
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""SELECT category, month_start, count(*),
                     count(DISTINCT holder_id), count(DISTINCT payee)
              FROM {SPENDING_SUBQUERY} WHERE payee IS NOT NULL GROUP BY category, ROLLUP (month_start)"""
    exact = collect_sorted_rows(run_sql(data_dir, sql))
    estimated = collect_sorted_rows(queries.approx_distinct_counts(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_reports_all_frequent_payees_and_no_rare_payees(spark, data_dir):
    sql = f"SELECT payee, count(*) FROM {SPENDING_SUBQUERY} WHERE payee IS NOT NULL GROUP BY payee"
    exact_counts = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    row_count = sum(exact_counts.values())
    reported = collect_sorted_rows(queries.frequent_payees(spark, data_dir))
    expected_payees = {
        payee for payee, count in exact_counts.items() if count >= 0.002 * row_count
    }
    assert expected_payees and expected_payees <= {payee for payee, _, _ in reported}
    for payee, estimate, total_rows in reported:
        assert total_rows == row_count
        assert exact_counts[payee] >= 0.0015 * row_count
        assert abs(estimate - exact_counts[payee]) <= 0.0005 * row_count
