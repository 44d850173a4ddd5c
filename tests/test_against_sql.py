"""Check every query and job against its SQL definition and its invariants."""

import duckdb
import pytest

from ledgerloom.catalog import JOBS, QUERIES
from ledgerloom.sql_definitions import has_sql_definition, sql_definition
from tests.awkward_tables import write_edge_case_tables
from tests.laws import INVARIANTS
from tests.support import (
    assert_matches_sql,
    run_queries_concurrently,
    run_sql,
    write_tables,
)

QUERIES_AND_JOBS = QUERIES | JOBS
NAMES_WITH_SQL = [name for name in QUERIES_AND_JOBS if has_sql_definition(name)]
NAMES_WITHOUT_SQL = [name for name in QUERIES_AND_JOBS if not has_sql_definition(name)]

# Results must not depend on the session time zone or on automatic broadcast joins.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def outcome(request, spark, medium_tables, tmp_path_factory):
    """Run all queries and jobs on a dataset. Return its name, its directory and the result futures."""
    dataset = request.param
    data_dir = medium_tables
    spark_conf = None
    if dataset == "awkward":
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp(dataset))
        spark_conf = NON_DEFAULT_SPARK_CONF
    if dataset == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp(dataset))
    return (
        dataset,
        data_dir,
        run_queries_concurrently(spark, QUERIES_AND_JOBS, data_dir, spark_conf),
    )


@pytest.mark.parametrize("name", NAMES_WITH_SQL)
def test_result_matches_sql_definition(outcome, name):
    _, data_dir, futures = outcome
    assert_matches_sql(futures[name].result(), data_dir, name)


@pytest.mark.parametrize("name", INVARIANTS)
def test_result_satisfies_invariant(outcome, name):
    dataset, data_dir, futures = outcome
    with duckdb.connect() as conn:
        conn.register("result", futures[name].result())
        conn.register("spending", run_sql(data_dir, sql_definition("spending_rows")))
        for dependency in filter(INVARIANTS[name].__contains__, futures):
            conn.register(dependency, futures[dependency].result())
        [(is_satisfied,)] = conn.sql(INVARIANTS[name]).fetchall()
    assert is_satisfied or (is_satisfied is None and dataset != "realistic")


@pytest.mark.parametrize("name", NAMES_WITHOUT_SQL)
def test_estimates_and_models_return_rows_unless_input_is_empty(outcome, name):
    dataset, _, futures = outcome
    assert (futures[name].result().num_rows == 0) == (dataset == "empty")
