"""Test license scanning against hand-computed cases and a reference edit-distance alignment."""

import random

import pytest

from ledgerloom.llm import joins
from ledgerloom.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from ledgerloom.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df


def run_license_scan(spark, rows, *templates):
    results = scan_licenses(make_documents_df(spark, rows), *templates).collect()
    spans = [
        [(span.label, span.start, span.end, span.similarity) for span in row.spans]
        for row in results
    ]
    return sorted(
        [
            (row.doc_id or 0, row.n_words, doc_spans)
            for row, doc_spans in zip(results, spans)
        ]
    )


def min_substring_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_finds_every_license_name_occurrence_in_edge_case_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (None, "MIT_License"),
        (None, "no licence"),
        (1, None),
        (2, ""),
        (3, "cc CC-BY cc\nby"),
        (3, "cc CC-BY cc\nby"),
        (4, "permit license, mit\xa0license, GNU general license, apache licenses"),
        (5, "x " * 200_000 + "GNU General Public License"),
    ]
    duplicate_result = (3, 5, [("cc-by", 1, 3, 1), ("cc-by", 3, 5, 1)])
    assert run_license_scan(spark, rows, NAME_TEMPLATES) == [
        (0, 2, []),
        (0, 2, [("mit", 0, 2, 1)]),
        (1, 0, []),
        (2, 0, []),
        duplicate_result,
        duplicate_result,
        (4, 8, []),
        (5, 200_004, [("gpl", 200_000, 200_004, 1)]),
    ]


def test_empty_table_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []


def test_matches_edited_notice_and_selects_most_similar_template(spark):
    notices = {notice.label: notice.text for notice in NOTICE_TEMPLATES}
    edited = (
        notices["bsd"]
        .replace("source and", "source code and")
        .replace(" or without", "")
    )
    actual = run_license_scan(
        spark,
        [(1, f"Read this. {edited}: none."), (2, notices["lgpl"])],
        NOTICE_TEMPLATES,
    )
    assert actual == [
        (1, 23, [("bsd", 2, 22, 1 - 3 / 21)]),
        (2, 30, [("lgpl", 0, 30, 1)]),
    ]


def test_candidate_voting_finds_all_reference_alignment_matches(spark):
    rng = random.Random(4)
    pattern, texts = rng.choices("abcdef", k=20), []
    for _ in range(300):
        text = rng.choices("abcdef", k=rng.randint(0, 5)) + pattern
        for _ in range(rng.randint(0, 7)):
            start = rng.randrange(len(text))
            text[start : start + rng.randint(0, 2)] = rng.choices(
                "abcdefg", k=rng.randint(0, 2)
            )
        texts.append(text)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    actual = run_license_scan(
        spark, rows, [Template("made-up", " ".join(pattern), 0.2)]
    )

    edit_distances = [min_substring_edit_distance(pattern, text) for text in texts]
    assert 50 < sum(distance <= 4 for distance in edit_distances) < 280
    max_similarities = [
        max((span[-1] for span in spans), default=None) for _, _, spans in actual
    ]
    assert max_similarities == [
        1 - distance / 20 if distance <= 4 else None for distance in edit_distances
    ]
