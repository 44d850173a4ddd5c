"""Impute a bank statement's missing dates, amounts and balances from its other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_any_date
from ledgerloom.functions.money import TOTAL_TYPE, null_to_zero, parse_money
from ledgerloom.operators.ordered import position_block, running_sums, with_nearest
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.statements.cleaning import ROW_KEY, deduplicate_rows
from ledgerloom.statements.institutions import BANK_MONEY

_REPAIRABLE_COLUMNS = ("txn_date", "movement", "balance")


def repair_bank_rows(bank_rows: DataFrame) -> DataFrame:
    """Deduplicate bank rows and impute ``txn_date``, ``movement`` and ``balance`` where possible.

    A missing date is taken from the nearest dated rows on both sides, if they agree. A missing
    movement is the change in balance since the next older row. A missing balance is derived from
    the nearest older balance, falling back to the nearest newer one, and the movements in between,
    provided none of those is missing. ``status`` is ``intact``, ``repaired`` or ``incomplete``.
    """
    block = position_block("row_no")
    movement = F.col("movement")
    balance = F.col("balance")
    sum_exprs = {"moved": null_to_zero(movement), "lost": movement.isNull().cast("int")}
    cumulative = running_sums(
        _parse_bank_rows(bank_rows), ["pull_id"], "row_no", block, sum_exprs
    )

    # Rows are ordered newest first. Within a segment with no missing movements, a balance plus all
    # newer movements is constant, so any row with a balance can anchor the rest of the segment.
    newer_movements = F.col("moved_before").cast(TOTAL_TYPE)
    segment_id = F.col("lost_before")
    reference_balance = (balance + newer_movements).alias("level")
    anchor = F.when(
        balance.isNotNull(), F.struct(reference_balance, segment_id.alias("stretch"))
    )
    fill_exprs = {"date": F.col("txn_date"), "row": F.struct(balance), "anchor": anchor}
    rows = with_nearest(
        checkpoint(cumulative), ["pull_id"], "row_no", block, fill_exprs
    )

    def derive_balance(anchor_col: str) -> Column:
        return F.when(
            F.col(f"{anchor_col}.stretch") == segment_id,
            F.col(f"{anchor_col}.level") - newer_movements,
        )

    inferred_date = F.when(
        F.col("date_before") == F.col("date_after"), F.col("date_after")
    )
    inferred_balances = derive_balance("anchor_after"), derive_balance("anchor_before")
    imputed_columns = {
        "txn_date": F.coalesce("txn_date", inferred_date),
        "movement": F.coalesce(movement, balance - F.col("row_after.balance")).cast(
            TOTAL_TYPE
        ),
        "balance": F.coalesce(balance, *inferred_balances).cast(TOTAL_TYPE),
    }
    has_nulls = F.greatest(*[F.col(name).isNull() for name in _REPAIRABLE_COLUMNS])
    status = (
        F.when(has_nulls, "incomplete")
        .when(F.col("had_gap"), "repaired")
        .otherwise("intact")
    )
    repaired = rows.withColumns({"had_gap": has_nulls, **imputed_columns})
    return repaired.select(
        *ROW_KEY, "account_id", *_REPAIRABLE_COLUMNS, status.alias("status")
    )


def _parse_bank_rows(bank_rows: DataFrame) -> DataFrame:
    """Parse and deduplicate bank rows.

    ``movement`` is null when either withdrawals or deposits is unparseable and the other is
    unparseable or 0.
    """
    withdrawals = F.col("withdrawals")
    deposits = F.col("deposits")
    has_nonzero_amount = (null_to_zero(withdrawals) != 0) | (
        null_to_zero(deposits) != 0
    )
    is_known = has_nonzero_amount | (withdrawals.isNotNull() & deposits.isNotNull())
    parsed = bank_rows.withColumns({name: parse_money(name) for name in BANK_MONEY})
    return deduplicate_rows(
        parsed,
        "account_id",
        parse_any_date(F.col("date_text"))["date"].alias("txn_date"),
        F.when(
            is_known, null_to_zero(deposits) - F.abs(null_to_zero(withdrawals))
        ).alias("movement"),
        "balance",
    )
