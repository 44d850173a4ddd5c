"""Streaming alerts. Each is raised once, even if the rows that trigger it are redelivered."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.budgets import BUDGET_KEY, current_budgets
from ledgerloom.analysis.totals import spending_rows
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.entries import CREDIT, has_type
from ledgerloom.functions.money import safe_divide, total
from ledgerloom.functions.outliers import exceeds_threshold, threshold
from ledgerloom.ledger.stored import read_ledger
from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources.incremental import ChangeSet, by_month
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.statements.cleaning import filter_valid_dates, parse_card_amount
from ledgerloom.streaming.runner import StreamJob

_ACTIVE_LABEL = "in-force"
_DAILY_SPEND_SCHEMA = (
    "holder_id bigint, category string, txn_date date, spend decimal(28,2)"
)
_BUDGET_ALERTS_SCHEMA = (
    "holder_id bigint, category string, month_start date, budget decimal(18,2),"
    " spend decimal(28,2), crossed_on date"
)
_CHARGE_KEY = ["holder_id", "account_id", "txn_date", "merchant", "amount"]
_CHARGE_ALERTS_SCHEMA = (
    "holder_id bigint, account_id bigint, txn_date date, merchant string, amount decimal(18,2),"
    " threshold double"
)


def stream_budget_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per holder, category and month in which spending exceeds the budget.

    Spending is stored by day because a late row can move ``crossed_on`` earlier. Budgets created,
    updated or deleted since the last run also raise or remove their alerts.
    """
    job = StreamJob(spark, "budget_alerts", output_dir)
    group_keys = ["holder_id", "category"]
    daily_spend = job.table(
        "daily_spend", _DAILY_SPEND_SCHEMA, by_month("txn_date"), *group_keys
    )
    alerts = job.table(
        "alerts", _BUDGET_ALERTS_SCHEMA, by_month("month_start"), *group_keys
    )
    budgets = checkpoint(current_budgets(read_table(spark, data_dir, "budgets")))

    def recompute_alerts(changes: ChangeSet, batch_label: str | None) -> None:
        """Recompute the alerts for the months affected by ``changes``."""
        affected_keys = changes.rows.select(
            *group_keys, month_start("txn_date").alias("month_start")
        ).distinct()
        exceeded = _find_exceeded_budgets(
            daily_spend.read(changes.partitions),
            budgets.join(affected_keys, BUDGET_KEY),
        )
        updates = affected_keys.join(exceeded, BUDGET_KEY, "left")
        alerts.upsert(
            updates, BUDGET_KEY, batch_label, keep=F.col("crossed_on").isNotNull()
        )

    def add_spending(batch_df: DataFrame, batch_label: str) -> None:
        by_day = spending_rows(batch_df).groupBy(*group_keys, "txn_date")
        changes = daily_spend.locate(by_day.agg(total("spend").alias("spend")))
        daily_spend.add_up(changes, [*group_keys, "txn_date"], batch_label)
        recompute_alerts(changes, batch_label)

    applied_budgets = Output(spark, f"{job.folder}/applied_budgets")
    budget_changes = None
    if daily_spend.exists():
        changed_keys = _find_changed_budget_keys(
            budgets, applied_budgets, alerts.read()
        )
        budget_changes = daily_spend.locate(
            changed_keys.withColumnRenamed("month_start", "txn_date")
        )
    if budget_changes and budget_changes.partitions:
        # Invalidate the budget snapshot first: it may not match the alerts during the update.
        applied_budgets.publish(lambda _: [])
        recompute_alerts(budget_changes, None)
    applied_budgets.publish(budgets.write.parquet, _ACTIVE_LABEL)

    job.for_each_batch(stream_table(spark, data_dir, "ledger_history"), add_spending)
    return alerts.read()


def stream_unusual_charges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an alert for each new card charge above its holder's historical outlier threshold."""
    job = StreamJob(spark, "unusual_charges", output_dir)
    alerts = job.table("alerts", _CHARGE_ALERTS_SCHEMA, by_month("txn_date"))
    thresholds = checkpoint(_charge_thresholds(read_ledger(spark, data_dir)))

    def raise_alerts(batch_df: DataFrame, batch_label: str) -> None:
        charges = parse_card_amount(salted_join(batch_df, thresholds, ["holder_id"]))
        outliers = filter_valid_dates(
            charges.filter(exceeds_threshold(F.col("amount"), F.col("threshold")))
        )
        alerts.append_unseen(
            outliers.select(*_CHARGE_KEY, "threshold").distinct(),
            _CHARGE_KEY,
            batch_label,
        )

    job.for_each_batch(stream_table(spark, data_dir, "card_rows"), raise_alerts)
    return alerts.read()


def _find_changed_budget_keys(
    budgets: DataFrame, applied_budgets: Output, alerts: DataFrame
) -> DataFrame:
    """Return the keys whose budget may have changed since the alerts were computed."""
    if not applied_budgets.is_at(_ACTIVE_LABEL):
        return budgets.select(*BUDGET_KEY).union(alerts.select(*BUDGET_KEY))
    previous_budgets = budgets.sparkSession.read.schema(budgets.schema).parquet(
        applied_budgets.folder()
    )
    row_counts = previous_budgets.union(budgets).groupBy(*budgets.columns).count()
    return row_counts.filter(F.col("count") == 1).select(*BUDGET_KEY)


def _find_exceeded_budgets(daily_spend: DataFrame, budgets: DataFrame) -> DataFrame:
    cumulative_spend = F.sum("spend").over(
        Window.partitionBy(*BUDGET_KEY).orderBy("txn_date")
    )
    return (
        daily_spend.withColumn("month_start", month_start("txn_date"))
        .join(budgets, BUDGET_KEY)
        .withColumn("so_far", cumulative_spend)
        .filter(F.col("so_far") > F.col("budget"))
        .groupBy(*BUDGET_KEY, "budget")
        .agg(F.max("so_far").alias("spend"), F.min("txn_date").alias("crossed_on"))
    )


def _charge_thresholds(ledger: DataFrame) -> DataFrame:
    charges = ledger.filter(has_type(CREDIT) & (F.col("amount") > 0))
    upper_bound = threshold(
        safe_divide(F.sum("amount"), F.count("*")), F.stddev_samp("amount")
    )
    return charges.groupBy("holder_id").agg(upper_bound.alias("threshold")).dropna()
