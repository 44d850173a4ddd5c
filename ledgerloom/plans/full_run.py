"""The end-to-end pipeline in one job: saved pages, statements, daily ledger, monthly cash flow."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analysis.cash_flow import monthly_cash_flow
from ledgerloom.functions.entries import year_and_month
from ledgerloom.ledger.build import daily_ledger, union_entries
from ledgerloom.plans.exports import publish_statements
from ledgerloom.plans.job import Job
from ledgerloom.plans.ledgers import UNREADABLE_ROWS, publish_ledger
from ledgerloom.sources.tables import read_table, table_fingerprint
from ledgerloom.statements.cleaning import unreadable_rows
from ledgerloom.statements.institutions import BANK_A, BANK_B, BANK_MONEY, CARD
from ledgerloom.statements.layouts import LAYOUTS, Layout
from ledgerloom.statements.pages import parse_pages, skipped_rows, statement_rows


def pages_to_cash_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Compute each holder's monthly cash flow from the saved pages of all institutions.

    Writes the statements under ``banking`` and ``credit``, skipped rows under ``quarantine``,
    the ``ledger`` and ``monthly_cash_flow``. Every output records the ``run_id``, which defaults to
    a fingerprint of the input files. A restarted run therefore resumes where it stopped, while a
    run over changed pages replaces all outputs.
    """
    run_id = run_id or table_fingerprint(spark, data_dir, "statement_pages")
    job = Job(spark, "pages-to-cash-flow", output_dir, run_id)
    pages_df = read_table(spark, data_dir, "statement_pages")
    parsed_df = job.publish_table(
        "work/parsed_pages", parse_pages(pages_df, LAYOUTS.values())
    )

    def extract_rows(layout: Layout) -> DataFrame:
        return job.publish_table(
            f"work/{layout.institution}_rows", statement_rows(parsed_df, layout)
        )

    statements = dict(
        zip(
            LAYOUTS,
            job.run_together(
                *[partial(extract_rows, layout) for layout in LAYOUTS.values()]
            ),
        )
    )
    string_casts = {name: F.col(name).cast("string") for name in BANK_MONEY}
    bank_df = (
        statements[BANK_A].withColumns(string_casts).unionByName(statements[BANK_B])
    )
    card_df = statements[CARD]

    def write_ledger_and_cash_flow() -> DataFrame:
        entries_df = job.publish_table("work/entries", union_entries(bank_df, card_df))
        ledger_df = daily_ledger(entries_df)
        cash_flow_df, _ = job.run_together(
            lambda: job.publish_table(
                "monthly_cash_flow", monthly_cash_flow(ledger_df)
            ),
            lambda: publish_ledger(job, ledger_df.select("*", *year_and_month())),
        )
        return cash_flow_df

    cash_flow_df, *_ = job.run_together(
        write_ledger_and_cash_flow,
        *[
            partial(publish_statements, job, statements[name], LAYOUTS[name])
            for name in LAYOUTS
        ],
        lambda: job.report("quarantine/skipped_rows", skipped_rows(parsed_df)),
        lambda: job.report(UNREADABLE_ROWS, unreadable_rows(bank_df, card_df)),
    )
    return cash_flow_df
