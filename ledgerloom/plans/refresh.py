"""Monthly refresh: merge newly pulled statements into the ledger table."""

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_number
from ledgerloom.functions.entries import is_filler
from ledgerloom.ledger import build
from ledgerloom.ledger.stored import (
    ENTRY_ID_COLUMNS,
    get_ledger_table,
    read_complete_ledger,
)
from ledgerloom.operators.calendar import (
    MAX_DAYS_IN_MONTH,
    active_spans,
    days_between_spans,
    find_missing_days,
    pack_days,
    unpack_days,
)
from ledgerloom.operators.ordered import add_global_row_number
from ledgerloom.plans.job import Job
from ledgerloom.plans.ledgers import UNREADABLE_ROWS
from ledgerloom.sources.incremental import ChangeSet, IncrementalTable
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics
from ledgerloom.sources.tables import read_tables
from ledgerloom.statements.cleaning import unreadable_rows

_HOLDER_DAY_KEY = ["holder_id", "txn_date"]
# New entry ids start in a range of 2 ** 48 values that contains no existing id.
_ID_RANGE_BITS = 48


def monthly_ledger_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Upsert statement rows into the ledger table, keyed by holder and day.

    The first run initializes the table from the ledger in ``ledger_dir`` (default: ``data_dir``).
    ``origin`` is ``stored`` for rows from that ledger, ``new`` for rows from statements, and
    ``filler`` for days without entries. The table also stores each row's account and an id that is
    stable while its day is unchanged. Only changed partitions are rewritten, in a single commit.
    The merge is idempotent.
    """
    job = Job(spark, "ledger-refresh", output_dir)
    table = get_ledger_table(spark, job.folder)
    bank_rows, card_rows = read_tables(spark, data_dir, "bank_rows", "card_rows")
    is_first_run = not table.exists()

    def ensure_table_and_get_bounds() -> DataFrame:
        if not is_first_run:
            return _load_or_compute_bounds(
                job, table, _to_single_day_spans(table.read())
            )
        history = read_complete_ledger(spark, ledger_dir or data_dir)
        packed_days, first_id = _packed_days_and_next_id(history)
        _save_next_id(job, first_id)
        table.append(_build_initial_rows(job, history, packed_days))
        return _load_or_compute_bounds(
            job, table, _to_single_day_spans(unpack_days(packed_days, "txn_date"))
        )

    def prepare_changes() -> ChangeSet:
        changes = table.locate(
            _with_origin(build.build_deduplicated_entries(bank_rows, card_rows), "new")
        )
        return (
            changes
            if is_first_run
            else table.locate(_filter_changed_days(changes, table))
        )

    changes, bounds, _ = job.run_together(
        prepare_changes,
        ensure_table_and_get_bounds,
        lambda: job.report(UNREADABLE_ROWS, unreadable_rows(bank_rows, card_rows)),
    )
    new_entries = _with_new_ids(job, changes.rows.drop("entry_id")).to(table.schema)
    # The table has no date gaps, so a holder's first and last day fully describe its coverage.
    covered_spans = bounds.unionByName(
        checkpoint(active_spans(new_entries, ["holder_id"], "txn_date"))
    )
    fillers = _build_gap_rows_with_ids(
        job, days_between_spans(covered_spans, ["holder_id"], "start", "end")
    )
    existing_month_changes, new_month_rows = table.split(
        ChangeSet(new_entries, changes.partitions)
    )
    table.upsert(
        existing_month_changes,
        _HOLDER_DAY_KEY,
        additions=fillers.unionByName(new_month_rows),
    )
    _load_or_compute_bounds(job, table, covered_spans)
    return table.read().drop(*ENTRY_ID_COLUMNS)


def _packed_days_and_next_id(history: DataFrame) -> tuple[DataFrame, int]:
    """Compute `pack_days` for the stored entries and the first new entry id in a single pass."""
    id_observation = Observation()
    id_ranges = F.collect_set(F.shiftright("entry_id", _ID_RANGE_BITS)).alias(
        "stretches"
    )
    # Keep old fillers with a null date: Spark loses observed metrics if no row reaches the shuffle.
    entry_day = F.when(~is_filler(), F.col("txn_date"))
    rows = history.observe(id_observation, id_ranges).withColumn("txn_date", entry_day)
    packed = pack_days(rows, ["holder_id"], "txn_date")
    packed_days, metrics = checkpoint_with_metrics(packed, size=F.count("*"))
    used_ranges = set(id_observation.get["stretches"] if metrics["size"] else [])
    return (
        packed_days,
        next(i for i in count() if i not in used_ranges) << _ID_RANGE_BITS,
    )


def _build_initial_rows(
    job: Job, history: DataFrame, packed_days: DataFrame
) -> DataFrame:
    """Return the stored ledger with regenerated filler rows.

    The original fillers are incomplete and inconsistently spelled. The ledger is already stored by
    month, so only the fillers need a shuffle.
    """
    stored_entries = history.filter(~is_filler())
    fillers = _build_gap_rows_with_ids(
        job, find_missing_days(stored_entries, ["holder_id"], "txn_date", packed_days)
    )
    return fillers.unionByName(_with_origin(stored_entries, "stored"))


def _filter_changed_days(changes: ChangeSet, table: IncrementalTable) -> DataFrame:
    """Return the incoming rows for each holder and day that differs from the table."""
    signed_inputs = [(changes.rows, 1), (table.read(changes.partitions), -1)]
    incoming, existing = (
        rows.drop("entry_id").withColumn("side", F.lit(sign))
        for rows, sign in signed_inputs
    )
    count_diffs = (
        incoming.union(existing)
        .groupBy(*incoming.columns[:-1])
        .agg(F.sum("side").alias("balance"))
    )
    changed_keys = checkpoint(
        count_diffs.filter("balance != 0").select(*_HOLDER_DAY_KEY).distinct()
    )
    return changes.rows.join(changed_keys, _HOLDER_DAY_KEY, "left_semi")


def _with_new_ids(job: Job, rows: DataFrame) -> DataFrame:
    """Assign ids that are unique across runs and ordered by account within each holder and day.

    The result is sorted by month, so it can be written without another shuffle.
    """
    # Spark sorts fastest when the leading sort column has high cardinality.
    holder_bits = F.pmod("holder_id", F.lit(2**35))
    sort_key = (
        month_number("txn_date") * 2**40 + holder_bits * 2**5 + F.dayofmonth("txn_date")
    )
    sort_columns = ["key", "holder_id", "account_id", *build.ENTRY_COLUMNS[2:]]
    numbered, row_count = add_global_row_number(
        rows.withColumn("key", sort_key), sort_columns, "entry_id"
    )
    first_id = _reserve_ids(job, row_count)
    return numbered.withColumn("entry_id", F.col("entry_id") + first_id).drop("key")


def _build_gap_rows_with_ids(job: Job, gaps: DataFrame) -> DataFrame:
    """Build a filler row for each missing day, sorted by month, with ids unique across runs.

    Only one row per holder and month is sorted and numbered; each reserves an id per day.
    """
    packed_days = checkpoint(pack_days(gaps, ["holder_id"], "gap_date"))
    numbered, row_count = add_global_row_number(
        packed_days, ["month_start", "holder_id"], "number"
    )
    first_id = _reserve_ids(job, row_count * MAX_DAYS_IN_MONTH)
    entry_id = (
        first_id + F.col("number") * MAX_DAYS_IN_MONTH + F.dayofmonth("gap_date") - 1
    )
    days = unpack_days(numbered, "gap_date").withColumn("entry_id", entry_id)
    return _with_origin(
        build.build_filler_entries(days, carried=["entry_id"]), "filler"
    )


def _reserve_ids(job: Job, num_ids: int) -> int:
    """Reserve ``num_ids`` consecutive unused ids and return the first."""
    first_id = int(job.output("next_entry_id").current().label)
    _save_next_id(job, first_id + num_ids)
    return first_id


def _save_next_id(job: Job, entry_id: int) -> None:
    job.output("next_entry_id").publish(lambda _: [], str(entry_id))


def _load_or_compute_bounds(
    job: Job, table: IncrementalTable, spans: DataFrame
) -> DataFrame:
    """Return each holder's first and last day, persisted alongside the table to avoid a scan.

    The bounds are computed from ``spans`` only if none are saved for the current table version.
    """
    bound_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    bounds = spans.groupBy("holder_id").agg(*bound_aggs)
    output = job.output("holder_bounds")
    output.publish(bounds.write.parquet, label=table.output.folder())
    return job.spark.read.schema(bounds.schema).parquet(output.folder())


def _to_single_day_spans(rows: DataFrame) -> DataFrame:
    return rows.select(
        "holder_id", *[F.col("txn_date").alias(name) for name in ("start", "end")]
    )


def _with_origin(rows: DataFrame, origin: str) -> DataFrame:
    return rows.withColumn("origin", F.lit(origin))
