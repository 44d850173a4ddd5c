"""Cash runway: how long each holder's balances would last at their recent spending rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.entries import spend
from ledgerloom.functions.money import null_to_zero, safe_divide, total
from ledgerloom.ledger.build import build_deduplicated_entries
from ledgerloom.statements.balances import dated_balances, latest_balance
from ledgerloom.statements.cleaning import union_statements, txn_date
from ledgerloom.statements.pulls import last_pull_day


def compute_cash_runway(
    bank_rows: DataFrame, card_rows: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute the cash runway in days for each holder with a bank balance.

    The runway is computed as of the last pull date; later rows are ignored. Each account
    contributes its latest balance, even if stale. Spending is averaged over ``lookback_days``, or
    over the holder's statement history if that is shorter. The runway is 0 if the total balance is
    not positive; otherwise it is null if there is no recent spending.
    """
    as_of = last_pull_day(bank_rows, card_rows)
    balances = (
        dated_balances(bank_rows)
        .filter(F.col("txn_date") <= as_of)
        .groupBy("holder_id", "account_id")
        .agg(latest_balance().alias("latest"))
        .groupBy("holder_id")
        .agg(
            total("latest.balance").alias("total_balance"),
            F.min("latest.txn_date").alias("oldest_balance_date"),
        )
    )
    history_days = F.datediff(as_of, F.min(txn_date())) + 1
    # Each date appears in only a few formats, so deduplicate first to parse far fewer strings.
    day_counts = (
        union_statements(bank_rows, card_rows)
        .select("holder_id", "date_text")
        .distinct()
        .groupBy("holder_id")
        .agg(
            F.least(history_days, F.lit(lookback_days))
            .cast("bigint")
            .alias("day_count")
        )
    )
    is_recent = F.datediff(as_of, txn_date()).between(0, lookback_days - 1)
    entries = build_deduplicated_entries(
        bank_rows.filter(is_recent), card_rows.filter(is_recent)
    )
    spending = entries.groupBy("holder_id").agg(total(spend()).alias("recent_spend"))

    balance = F.col("total_balance")
    daily_spend = safe_divide(F.col("recent_spend"), F.col("day_count"))
    runway_days = F.when(balance > 0, safe_divide(balance, daily_spend)).otherwise(0.0)
    return (
        balances.select("holder_id", as_of.alias("as_of"), *balances.columns[1:])
        .join(day_counts, "holder_id")
        .join(spending, "holder_id", "left")
        .withColumn("recent_spend", null_to_zero("recent_spend"))
        .withColumns({"daily_spend": daily_spend, "runway_days": runway_days})
    )
