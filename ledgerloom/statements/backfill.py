"""Plan the pulls needed to backfill gaps in each account's statement coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.statements.institutions import PULL_WINDOWS
from ledgerloom.statements.pulls import covered_periods, last_pull_day

_DATE_ADD_BY_UNIT = {"day": F.date_add, "month": F.add_months}


def backfill_plan(
    bank_rows: DataFrame,
    card_rows: DataFrame,
    accounts: DataFrame,
    pull_windows: Mapping[str, Sequence[str]] = PULL_WINDOWS,
) -> DataFrame:
    """Return each coverage gap up to the last pull date and the pull window that best fills it.

    ``pull_windows`` maps each institution to its lookback windows from that date, e.g. ``30 days``
    or ``3 months``. The window that recovers the most days is chosen, with ties going to the
    shortest. ``lost_days`` counts the days that no window can recover.
    """
    as_of_date = last_pull_day(bank_rows, card_rows)
    next_from_date = F.lead("from_date").over(
        Window.partitionBy("account_id").orderBy("from_date")
    )
    gaps_df = covered_periods(bank_rows, card_rows).select(
        "account_id",
        F.date_add("to_date", 1).alias("from_date"),
        F.least(F.date_sub(next_from_date, 1), as_of_date).alias("to_date"),
    )

    def build_candidate(institution: str, window: str) -> Column:
        length, unit = window.split()
        start = _DATE_ADD_BY_UNIT[unit.removesuffix("s")](as_of_date, -int(length))
        days = F.datediff("to_date", F.greatest("from_date", start)) + 1
        candidate = F.struct(
            days.alias("days"), start.alias("start"), F.lit(window).alias("window")
        )
        return F.when((F.col("institution") == institution) & (days > 0), candidate)

    candidates = [
        build_candidate(name, window)
        for name, windows in pull_windows.items()
        for window in windows
    ]
    best_candidate = F.array_max(
        F.array(*candidates).cast("array<struct<days int, start date, window string>>")
    )
    recoverable_days = F.zeroifnull("best.days").cast("bigint")
    return (
        gaps_df.filter(F.col("from_date") <= F.col("to_date"))
        .join(accounts.select("account_id", "institution"), "account_id", "left")
        .withColumn("best", best_candidate)
        .select(
            *gaps_df.columns,
            "institution",
            F.col("best.window").alias("pull_window"),
            recoverable_days.alias("recoverable_days"),
            (F.datediff("to_date", "from_date") + 1 - recoverable_days).alias(
                "lost_days"
            ),
        )
    )
