"""Test conversation reconstruction from quoted replies. All messages are synthetic."""

import re

import pytest

from ledgerloom.llm.quotations import link_quotations
from ledgerloom.session import changed_settings
from tests.llm.support import table
from tests.support import collect_sorted_rows

SCHEMA = "thread_id string, message_id bigint, sent_at bigint, role string, text string"
CHAIN_LENGTH = 11

THREADS = {
    "tree": [
        "Which pan is best? Mine burns\neverything.",
        "On Monday, Kim wrote:\r\n> which pan\r\n>  is best?\r\n\r\nCast iron, always.",
        "Does anyone sell a kettle?",
        "Too heavy for me.\n\nAl wrote:\n\n> Kim wrote:\n>> Which pan is best?\n> Cast iron always",
        "> Mine burns everything.\nLess heat.\n\n> Which pan is best?\n\nSteel.",
        "> Does anyone sell a kettle?",
    ],
    "same answers": [
        "Tea?",
        "Coffee?",
        "> Tea?\nYes.",
        "> Coffee?\nYes.",
        "> > Coffee?\n> Yes.\nWith milk?",
    ],
    "gaps": [
        "> A later remark.\nShe wrote:\nthe start. 1 > 0",
        ">> 1 > 0\n> A deleted answer.\nA later remark.",
        "> Cast iron, always.\nThat was in another thread.",
    ],
    "chain": ["Step 0."]
    + [f"> Step {n - 1}.\nStep {n}." for n in range(1, CHAIN_LENGTH)],
    None: [None, "", "Long line.\n" * 20_000 + "The end.", "> The end.\nAt last."],
}


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (thread_id, message_id, 10 * message_id, "user", text)
        for thread_id, texts in THREADS.items()
        for message_id, text in enumerate(texts)
    ]
    rows += rows[:3] + [
        ("nulls", None, None, None, "Hi."),
        ("nulls", 5, None, None, "> Hi.\nHo."),
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        linked_rows = link_quotations(table(spark, SCHEMA, rows)).collect()

    def select_thread_columns(thread_id, *columns):
        thread_rows = sorted(
            (row for row in linked_rows if row.thread_id == thread_id),
            key=lambda row: row[3] or 0,
        )
        return [tuple(row[column] for column in columns) for row in thread_rows]

    return select_thread_columns


def test_builds_reply_ordered_trees_from_flat_thread(linked):
    assert linked("tree", "parent_id", "conversation_id", "depth", "turn", "text") == [
        (None, 0, 0, 0, "Which pan is best? Mine burns\neverything."),
        (0, 0, 1, 1, "Cast iron, always."),
        (None, 2, 0, 0, "Does anyone sell a kettle?"),
        (1, 0, 2, 3, "Too heavy for me."),
        (0, 0, 1, 2, "Less heat.\n\nSteel."),
        (2, 2, 1, 1, ""),
    ]


def test_nested_quote_disambiguates_identical_replies(linked):
    assert linked("same answers", "parent_id") == [(None,), (None,), (0,), (1,), (3,)]


def test_parent_must_be_earlier_message_in_same_thread(linked):
    assert linked("gaps", "parent_id", "quote_level", "text") == [
        (None, None, "She wrote:\nthe start. 1 > 0"),
        (0, 2, "A later remark."),
        (None, None, "That was in another thread."),
    ]


def test_numbers_long_reply_chain_across_partitions(linked):
    assert linked("chain", "conversation_id", "depth", "turn") == [
        (0, n, n) for n in range(CHAIN_LENGTH)
    ]


def test_handles_nulls_and_very_long_text(linked):
    texts = ["", "", THREADS[None][2], "At last."]
    assert linked(None, "parent_id", "text") == list(zip([None, None, None, 2], texts))
    assert linked("nulls", "message_id", "turn", "role") == [
        (None, 0, None),
        (5, 1, None),
    ]


def test_handles_empty_table_and_plan_has_no_python_udfs(spark, capsys):
    result = link_quotations(table(spark, SCHEMA, []))
    result.explain()
    assert collect_sorted_rows(result) == []
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
