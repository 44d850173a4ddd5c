"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.sql_definitions import sql_definition

PULLED_AT = datetime(2024, 7, 14, 12, tzinfo=UTC)

_DEFAULTS = {
    "holder_id": 1,
    "account_id": 10,
    "pull_id": 100,
    "page_no": 1,
    "pulled_at": PULLED_AT,
    "set_at": PULLED_AT,
}
_AUTO_INCREMENT_COLUMNS = ("entry_id", "budget_id", "page_id", "row_no")


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dicts. Omitted columns get their test default, or null."""
    institution = "card" if table_name == "card_rows" else "bank_a"
    rows_with_defaults = [
        {
            **_DEFAULTS,
            "institution": institution,
            **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, index),
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_statement_files(base_dir, files):
    """Write each statement_files row as a CSV file, with its IDs encoded in the path."""
    for file in files:
        account_dir = f"holder_id={file.holder_id}/account_id={file.account_id}"
        path = (
            base_dir
            / f"institution={file.institution}/{account_dir}/pull_id={file.pull_id}.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file.csv_text or "").encode())


def make_ledger_entry(day, amount, txn_type="withdraw", **extra_columns):
    """Build a ledger row as a dict."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "txn_date": day,
        "amount": Decimal(str(amount)),
        "txn_type": txn_type,
        **extra_columns,
    }


def make_card_page(*merchants):
    """Build a synthetic HTML card statement page with one charge per merchant."""
    rows = "".join(
        f"<tr><td>Jul 2, 2024</td><td><span>{merchant}</span></td><td></td><td>$1.00</td></tr>"
        for merchant in merchants
    )
    return (
        f'<table class="spend-manager-transaction-table"><tbody>{rows}</tbody></table>'
    )


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as a deterministically sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def evaluate(spark, column_fn, values):
    """Apply a column function to each value and return the results in input order."""
    input_df = spark.createDataFrame(
        pa.table({"number": range(len(values)), "value": list(values)})
    )
    results = sorted(
        input_df.select("number", column_fn(F.col("value")).alias("result")).collect()
    )
    return [row.asDict(recursive=True)["result"] for row in results]


def assert_expression_results(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def run_queries_concurrently(spark, queries, data_dir, spark_conf=None):
    """Run queries concurrently, since small ones mostly wait. Return Arrow table futures by name."""

    def run_query(query):
        session = spark.newSession()
        for key, value in (spark_conf or {}).items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                path_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')"
                )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, query_name):
    expected = run_sql(data_dir, sql_definition(query_name))
    assert result.schema.names == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
