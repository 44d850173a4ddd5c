"""Match related ledger entries: own-account transfers, card bill payments and refunds.

Entries are matched by their position within a sorted group, which avoids pairwise comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.entries import (
    CREDIT,
    DEPOSITS,
    WITHDRAW,
    has_payee,
    has_type,
    payee,
)
from ledgerloom.operators.balancing import salted_join
from ledgerloom.operators.matching import match_to_latest_cause
from ledgerloom.operators.ordered import position_block, running_sums
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics, stage

MAX_PAYMENT_LAG_DAYS = 5
MAX_REFUND_LAG_DAYS = 90
# By default, this is the largest window group limit that Spark pushes down before a shuffle.
LARGE_GROUP_ROWS = 1000

_TRANSFER_MATCH_KEYS = ["holder_id", "txn_date", "amount"]


def own_transfers(ledger: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Pair withdrawals and deposits with the same holder, date and amount on different accounts.

    The nth withdrawal in a group is paired with the nth deposit. A single aggregation over the
    candidates finds each group's first pair, so only the rare groups with multiple pairs need row
    numbering. The result includes the withdrawal's ``carried`` columns.
    """
    is_bank_txn = has_type(WITHDRAW, DEPOSITS) & (F.col("amount") != 0)
    bank_txns = ledger.filter(is_bank_txn & F.col("account_id").isNotNull()).select(
        "entry_id",
        "account_id",
        "holder_id",
        "txn_date",
        F.abs("amount").alias("amount"),
        has_type(WITHDRAW).alias("outgoing"),
        *carried,
    )
    bank_txns = _find_transfer_candidates(bank_txns)
    groups = bank_txns.groupBy(*_TRANSFER_MATCH_KEYS).agg(
        F.count("*").alias("count"),
        F.least(F.count_if("outgoing"), F.count_if(~F.col("outgoing"))).alias("pairs"),
        *_first_pair_aggregates(carried),
    )
    groups = checkpoint(groups.filter(F.col("count") > 1))
    # Staging gives Spark size statistics, so it can avoid shuffling bank_txns if this table is small.
    multi_pair_keys = stage(
        groups.filter(F.col("pairs") > 1)
        .select(*_TRANSFER_MATCH_KEYS)
        .hint("rebalance")
    )
    numbered = running_sums(
        checkpoint(
            salted_join(
                bank_txns,
                multi_pair_keys,
                _TRANSFER_MATCH_KEYS,
                "left_semi",
                counts=groups,
            )
        ),
        keys=[*_TRANSFER_MATCH_KEYS, "outgoing"],
        order="entry_id",
        block=position_block("entry_id"),
        values={"entries": F.lit(1)},
    )
    later_pairs = numbered.filter(F.col("entries_before") > 0).groupBy(
        *_TRANSFER_MATCH_KEYS, "entries_before"
    )
    pairs = groups.unionByName(
        later_pairs.agg(*_first_pair_aggregates(carried)), allowMissingColumns=True
    )
    return pairs.filter(F.col("from_account") != F.col("to_account")).select(
        "withdraw_id",
        "deposit_id",
        *_TRANSFER_MATCH_KEYS,
        "from_account",
        "to_account",
        *carried,
    )


def match_card_payments_to_withdrawals(
    ledger: DataFrame,
    max_lag_days: int = MAX_PAYMENT_LAG_DAYS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Match card payments to the holder's latest preceding withdrawal of the same amount."""
    matches = match_to_latest_cause(
        ledger.withColumn("size", F.abs("amount")),
        keys=["holder_id", "size"],
        is_cause=has_type(WITHDRAW),
        is_effect=_is_card_payment(),
        max_lag_days=max_lag_days,
        carried=carried,
    )
    return matches.select(
        F.col("effect_id").alias("payment_id"),
        "holder_id",
        F.col("size").alias("amount"),
        F.col("cause_id").alias("withdraw_id"),
        F.col("cause_date").alias("withdrawn_on"),
        "lag_days",
        *carried,
    )


def card_payment_matches(
    ledger: DataFrame, max_lag_days: int = MAX_PAYMENT_LAG_DAYS
) -> DataFrame:
    """Return every card payment or refund with the withdrawal that funded it, if any."""
    payments = ledger.filter(_is_card_payment()).select(
        F.col("entry_id").alias("payment_id"),
        "holder_id",
        "txn_date",
        F.abs("amount").alias("amount"),
    )
    matches = match_card_payments_to_withdrawals(ledger, max_lag_days).select(
        "payment_id", "withdraw_id", "lag_days"
    )
    return payments.join(matches, "payment_id", "left")


def find_refunded_charges(
    ledger: DataFrame,
    max_lag_days: int = MAX_REFUND_LAG_DAYS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Find card charges that the payee later refunded in full to the same card.

    Each refund matches the latest unmatched charge of the same amount (last in, first out), using
    the running count of open charges as the nesting depth. The result includes the charge's
    ``carried`` columns.
    """
    match_keys = ["holder_id", "account_id", "payee", "size"]
    is_refund = F.col("is_refund")
    is_card_txn = has_type(CREDIT) & has_payee() & F.col("account_id").isNotNull()
    card_txns = ledger.filter(is_card_txn & (F.col("amount") != 0)).withColumns(
        {"payee": payee(), "size": F.abs("amount"), "is_refund": F.col("amount") < 0}
    )
    refund_keys = checkpoint(card_txns.filter(is_refund).select(*match_keys).distinct())
    entry = F.struct("txn_date", "is_refund", "entry_id", *carried).alias("entry")
    candidates = card_txns.join(refund_keys, match_keys, "left_semi").select(
        *match_keys, entry
    )
    with_open_counts = running_sums(
        checkpoint(candidates).select("*", "entry.*"),
        keys=match_keys,
        order="entry",
        block=F.struct("txn_date", "is_refund", position_block("entry_id")),
        values={"open": F.when(is_refund, -1).otherwise(1)},
    )
    depth = F.col("open_before") - is_refund.cast("int")
    charge = F.lag("entry").over(
        Window.partitionBy(*match_keys, depth).orderBy("entry")
    )
    return (
        with_open_counts.withColumn("charge", charge)
        .withColumn("lag_days", F.datediff("txn_date", "charge.txn_date"))
        .filter(is_refund & (F.col("lag_days") <= max_lag_days))
        .select(
            F.col("entry_id").alias("refund_id"),
            F.col("charge.entry_id").alias("charge_id"),
            *match_keys[:-1],
            F.col("size").alias("amount"),
            F.col("charge.txn_date").alias("charged_on"),
            "lag_days",
            *[F.col("charge")[name].alias(name) for name in carried],
        )
    )


def find_internal_entries(ledger: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the distinct bank entries that are part of an own-account transfer or pay a card bill.

    The result includes the withdrawal's ``carried`` columns.
    """
    leg_columns = [
        F.col("withdraw_id").alias(WITHDRAW),
        F.col("deposit_id").alias(DEPOSITS),
    ]
    pairs = own_transfers(ledger, carried)
    transfers = pairs.unpivot(
        [*_TRANSFER_MATCH_KEYS, *carried], leg_columns, "txn_type", "entry_id"
    )
    bill_payments = match_card_payments_to_withdrawals(ledger, carried=carried).select(
        "holder_id",
        F.col("withdrawn_on").alias("txn_date"),
        "amount",
        F.lit(WITHDRAW).alias("txn_type"),
        F.col("withdraw_id").alias("entry_id"),
        *carried,
    )
    return transfers.unionByName(bill_payments).distinct()


def _find_transfer_candidates(bank_txns: DataFrame) -> DataFrame:
    """Drop small groups that lack a withdrawal or a deposit, and checkpoint the remaining rows.

    This takes one scan, in which each task shuffles at most `LARGE_GROUP_ROWS` rows per group. If
    any groups reach that limit, a second scan fetches all their rows.
    """
    # Spark sorts fastest when the first column has high cardinality.
    keys = ["amount", "holder_id", "txn_date"]
    window = Window.partitionBy(*keys)
    top_rows = top_n_per_group(
        bank_txns, keys, ["entry_id"], LARGE_GROUP_ROWS
    ).withColumns(
        {
            "size": F.count("*").over(window),
            "withdrawals": F.count_if("outgoing").over(window),
        }
    )
    size = F.col("size")
    is_small_with_pair = (size < LARGE_GROUP_ROWS) & F.col("withdrawals").between(
        1, size - 1
    )
    is_large_group_marker = F.col("place") == LARGE_GROUP_ROWS
    candidates, metrics = checkpoint_with_metrics(
        top_rows.filter(is_small_with_pair | is_large_group_marker).select(
            *bank_txns.columns, "place"
        ),
        large_groups=F.count_if(is_large_group_marker),
    )
    small_groups = candidates.filter(~is_large_group_marker).drop("place")
    if not metrics["large_groups"]:
        return small_groups
    # Staging the other side of the join lets adaptive query execution split skewed partitions.
    large_group_keys = stage(
        candidates.filter(is_large_group_marker).select(*keys).hint("rebalance")
    )
    join_condition = [bank_txns[key].eqNullSafe(large_group_keys[key]) for key in keys]
    return small_groups.unionByName(
        checkpoint(bank_txns.join(large_group_keys, join_condition, "left_semi"))
    )


def _first_pair_aggregates(carried: Sequence[str]) -> list[Column]:
    """Build aggregates for the id and account of a group's first withdrawal and first deposit."""
    withdraw_id = F.when(F.col("outgoing"), F.col("entry_id"))
    deposit_id = F.when(~F.col("outgoing"), F.col("entry_id"))
    return [
        F.min(withdraw_id).alias("withdraw_id"),
        F.min(deposit_id).alias("deposit_id"),
        F.min_by("account_id", withdraw_id).alias("from_account"),
        F.min_by("account_id", deposit_id).alias("to_account"),
        *[F.min_by(name, withdraw_id).alias(name) for name in carried],
    ]


def _is_card_payment() -> Column:
    return has_type(CREDIT) & (F.col("amount") < 0)
