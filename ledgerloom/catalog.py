"""Registry of all queries and jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerloom.analysis import queries as analysis
from ledgerloom.ledger import queries as ledger
from ledgerloom.models import queries as models
from ledgerloom.plans import (
    closing,
    exports,
    full_run,
    importing,
    ledgers,
    loading,
    refresh,
    routing,
)
from ledgerloom.statements import queries as statements
from ledgerloom.streaming import accounts, alerts, ingest, totals

Runnable = Callable[..., DataFrame]


def _get_module_functions(module: ModuleType) -> list[Runnable]:
    functions = filter(inspect.isfunction, vars(module).values())
    return [
        function for function in functions if function.__module__ == module.__name__
    ]


def _index_by_name(*functions: Runnable) -> dict[str, Runnable]:
    return {function.__name__: function for function in functions}


# Queries take (spark, data_dir) and are read-only.
QUERIES = _index_by_name(
    *_get_module_functions(statements),
    *_get_module_functions(ledger),
    *_get_module_functions(analysis),
    *_get_module_functions(models)
)

# Jobs take (spark, data_dir, output_dir) and write to output_dir.
BATCH_JOBS = _index_by_name(
    exports.export_bank_a_statements,
    exports.export_bank_b_statements,
    exports.export_card_statements,
    loading.load_statement_files,
    loading.quarantine_rows,
    routing.route_accounts,
    ledgers.build_daily_ledger,
    ledgers.build_signed_ledger,
    ledgers.ledger_csv_handoff,
    full_run.pages_to_cash_flow,
    refresh.monthly_ledger_refresh,
    importing.import_statement_folders,
    closing.monthly_close,
)
STREAMING_JOBS = _index_by_name(
    ingest.stream_file_ingest,
    ingest.stream_ingest_health,
    accounts.stream_card_upsert,
    accounts.stream_latest_balance,
    totals.stream_monthly_cash_flow,
    totals.stream_sliding_category_spending,
    alerts.stream_budget_alerts,
    alerts.stream_unusual_charges,
)

JOBS = BATCH_JOBS | STREAMING_JOBS
