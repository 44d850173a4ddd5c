"""Tests for parsing saved HTML pages. All markup is synthetic."""

import html
import html.entities
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import markup
from ledgerloom.statements import pages
from ledgerloom.statements.layouts import LAYOUTS
from tests.support import (
    PULLED_AT,
    assert_expression_results,
    make_card_page,
    evaluate,
    make_input_df,
    collect_sorted_rows,
)

BANK_A_CLASSES = (
    "td-margin-bottom-medium wide td-table td-table-border-column td-table-border-row"
)


def extract_statement(spark, institution, *saved_pages):
    rows = [{"institution": institution, **page} for page in saved_pages]
    parsed_df = pages.parse_pages(
        make_input_df(spark, "statement_pages", rows), LAYOUTS.values()
    )
    statement_df = pages.statement_rows(parsed_df, LAYOUTS[institution])
    return (
        collect_sorted_rows(
            statement_df.drop("holder_id", "account_id", "institution")
        ),
        parsed_df,
    )


def test_decodes_all_named_entities(spark):
    texts = [f"a&{name} b" for name in html.entities.html5]
    assert evaluate(spark, markup.decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_decodes_numeric_and_malformed_entities(spark):
    texts = [
        "&#233;&#xE9;&#X1f381;",
        "&#150;&#129;",
        "&#0;&#xD800;&#1114112;&#99999999999;",
    ]
    texts += [
        "&#65279;",
        "&#00065",
        "&amp;lt;",
        "A & B &; &# &#x; &bogus; &",
        "&&amp;&",
        "",
    ]
    assert evaluate(spark, markup.decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_select_all_respects_html_structure(spark):
    def extract_texts(page):
        elements = markup.select_all(
            F.concat(F.lit("<body>"), page), "div", markup.has_class("x")
        )
        return F.transform(elements, markup.spaced_text)

    nested_divs = "<div>" * 200 + "a" + "</div>" * 200
    expected = {
        "<DIV CLASS='y x'>a</DIV ><div class=x>b</div><div\nclass = \"x\">c</div>": [
            "a",
            "b",
            "c",
        ],
        '<div class="xx">a</div><div data-class="x">b</div><divider class="x">c</divider>': [],
        '<div class="X">a</div><div title=\' class="x"\' class="y" id="x">b</div>': [],
        '<div class="x">a<div>b<div class="x">c</div></div>d</div>e': ["abcd", "c"],
        '<a title="<div class=x>">a</a><div title="1 > 0" class="x"><i alt="</div>">b</i>c</div>': [
            "bc"
        ],
        '<!-- <div class="x">a</div> --><script>"<div class=x>"</script><div class=x>b<!-- -->c': [
            "bc"
        ],
        "<div class=x>it's 1 < 2 &lt;b&gt;\xa0\n ok</div>": ["it's 1 < 2 <b> ok"],
        f"<div class=x>{nested_divs}b</div>c": ["ab"],
        None: None,
    }
    assert_expression_results(spark, extract_texts, expected)


def test_extracts_bank_a_rows(spark):
    page = f"""<table class="td-table"><tr><td>1</td></tr><tr>{"<td>x</td>" * 5}</tr></table>
        <table class="{BANK_A_CLASSES}">
        <tr>{"<td>header</td>" * 5}</tr>
        <tr><td>&nbsp;Jul 2, 2024 </td><td><a>cut…</a><div class="a td-forscreenreader">View more
            View more Caf&eacute; <b> &amp; </b>  Bar&nbsp;</div></td>
            <td>&minus;$1,200.505</td><td>&nbsp;</td><td>n/a</td></tr>
        <tr class="line td-JShide td-details3">{"<td>hidden</td>" * 5}</tr>
        <tr>{"<td>six</td>" * 6}</tr>
        <tr><td>Pending</td><td><a>View more</a></td><td></td><td>$ <i>7</i></td><td>8</td></tr>
        </table>"""
    rows, parsed_df = extract_statement(spark, "bank_a", {"html": page})
    assert rows == [
        (100, 0, "Jul 2, 2024", "Café&Bar", Decimal("-1200.51"), 0, 0),
        (100, 1, "Pending", "", 0, 7, 8),
    ]
    skipped_df = pages.skipped_rows(parsed_df).select("position", "reason", "markup")
    assert collect_sorted_rows(skipped_df) == [
        (1, "cells", "<tr>" + "<td>six</td>" * 6)
    ]


def test_extracts_bank_b_rows(spark):
    def make_cell(text, classes=""):
        return f'<td class="{classes} ng-star-inserted">{text}</td>'

    parts = (" a ", "&nbsp;", "b\n c")
    lines = "".join(f'<div class="ng-star-inserted">{part}</div>' for part in parts)
    row_tag = '<tr data-role="transaction-list-table-transaction">'
    page = f"""<table><tbody><tr><td><table class="rbc-transaction-list-table"><tbody>
        <tr data-role="divider">{make_cell("July") * 5}</tr>
        {row_tag}<td class="flag">!</td>{make_cell(" Jul 2,  2024")}{make_cell(lines + "<div>hint</div>")}
            {make_cell("-$5.00", "rbc-transaction-list-withdraw")}{make_cell("–")}{make_cell("$9")}{make_cell("x")}</tr>
        {row_tag}{make_cell("short") * 4}</tr>
        </tbody><tbody>{row_tag}{make_cell("second body") * 5}</tr></tbody></table>
        </td></tr></tbody></table>"""
    rows, parsed_df = extract_statement(spark, "bank_b", {"html": page})
    assert rows == [(100, 0, "Jul 2, 2024", "a b c", "-$5.00", "", "$9")]
    assert pages.skipped_rows(parsed_df).count() == 1


def test_extracts_card_rows(spark):
    page = """<table class="spend-manager-transaction-table">
        <thead><tr><td>Date</td><td><span>Details</span></td><td></td><td>Amount</td></tr></thead>
        <tbody>
        <tr><td>a</td><td><img title=" Home &amp;  Garden"/><img title="second">
            <span> b <span>c</span> d</span><span>e</span></td><td></td><td>1</td><td>x</td></tr>
        <tr><td></td><td><img src="x"><img title="second"><span></span></td><td></td><td></td></tr>
        <tr><td>a</td><td>no span</td><td></td><td><span>1</span></td></tr>
        <tr></tr>
        <tr><td>f<td><span>end tags left out</span><td><td>2
        </tbody></table>"""
    rows, parsed_df = extract_statement(spark, "card", {"html": page})
    assert rows == [
        (100, 0, "a", " Home &  Garden", "b c d", "1"),
        (100, 1, "", None, "", ""),
        (100, 2, "f", None, "end tags left out", "2"),
    ]
    assert pages.skipped_rows(parsed_df).count() == 2


def test_ignores_nested_and_subsequent_tables(spark):
    page = make_card_page("a", "b").replace(
        "<td></td>", f"<td>{make_card_page('nested')}</td>"
    )
    page = page.replace("</tr></tbody></table>", "</table>") + make_card_page("later")
    rows, parsed_df = extract_statement(
        spark, "card", {"html": f"<!-- {make_card_page('comment')} -->{page}"}
    )
    assert [row[4:] for row in rows] == [("a", "$1.00"), ("b", "$1.00")]
    assert pages.skipped_rows(parsed_df).isEmpty()


def test_row_numbers_are_contiguous_across_duplicate_and_missing_pages(spark):
    saved_pages = {
        5000: make_card_page("d"),
        1: make_card_page("a", "b"),
        2: None,
        3: "<p>Error</p>",
    }
    saved_pages = [
        {"page_no": page_no, "html": page} for page_no, page in saved_pages.items()
    ] * 2
    saved_pages += [
        {"page_no": 4, "html": make_card_page("b", "c")},
        {"pull_id": 7, "html": make_card_page("z")},
    ]
    rows, parsed_df = extract_statement(spark, "card", *saved_pages)
    assert [(row[0], row[1], row[4]) for row in rows] == [
        (7, 0, "z"),
        *[(100, row_no, merchant) for row_no, merchant in enumerate("abbcd")],
    ]
    skipped_df = pages.skipped_rows(parsed_df).select("page_no", "reason")
    assert collect_sorted_rows(skipped_df) == [
        (2, "no_transactions"),
        (3, "no_transactions"),
    ]


def test_parses_large_page_without_truncation(spark):
    merchants = [*map(str, range(20_000)), "<b>x</b>" * 50_000]
    rows, _ = extract_statement(spark, "card", {"html": make_card_page(*merchants)})
    assert [row[4] for row in rows] == [*merchants[:-1], "x" * 50_000]


def test_deep_nesting_preserves_text_rows_and_accounts(spark):
    def nest(start_tag, end_tag, depth, content):
        return start_tag * depth + content + end_tag * depth

    depths = [7, 8, 9, 10, 11, 200, 5000]
    merchants = [
        f"A {nest('<span>', '</span>', n, 'deep')} Z</span><span>next" for n in depths
    ]
    tables = [nest("<table><tr><td>", "</td></tr></table>", n, "deep") for n in depths]
    html_pages = [
        make_card_page(*merchants),
        *[make_card_page(f"A {table} Z", "A deep Z") for table in tables],
    ]
    saved_pages = [
        {"page_no": page_no, "html": page * 2}
        for page_no, page in enumerate(html_pages)
    ]
    rows, _ = extract_statement(spark, "card", *saved_pages)
    assert [row[4:] for row in rows] == [("A deep Z", "$1.00")] * 3 * len(depths)

    def make_account_div(text):
        return f'<div class="account-name"><a class="uf-account-name-and-link">{text}</a></div>'

    overview_html = f"""<div class="credit-accounts" id="pfsTableCA_BANKBanking">{make_account_div("A")}
        {nest("<div>", "</div>", 200, make_account_div("B"))}{make_account_div("C")}</div>{make_account_div("outside")}"""
    overview_rows = [
        {"html": overview_html, "institution": institution}
        for institution in ("bank_a", "card")
    ]
    result = pages.listed_accounts(
        make_input_df(spark, "overview_pages", overview_rows),
        make_input_df(spark, "accounts", []),
    )
    assert [row[2] for row in collect_sorted_rows(result)] == [*"ABC"] * 2


def test_audit_distinguishes_missing_and_empty_tables(spark):
    saved_pages = [
        ("card", make_card_page("a").replace("</tbody>", "<tr></tr></tbody>")),
        ("card", '<table class="spend-manager-transaction-table"></table>'),
        ("card", None),
        ("bank_a", make_card_page("a")),
        ("other", make_card_page("a")),
    ]
    rows = [
        {"page_no": page_no, "institution": name, "html": page}
        for page_no, (name, page) in enumerate(saved_pages)
    ]
    audit_df = pages.audit_pages(make_input_df(spark, "statement_pages", rows * 2))
    assert [row[4:] for row in collect_sorted_rows(audit_df)] == [
        (True, 1, 1),
        (True, 0, 0),
        *[(False, 0, 0)] * 3,
    ]


def test_extracts_accounts_only_from_expected_container(spark):
    def make_link(name):
        return f'<a class="uf-account-name-and-link">{name}</a>'

    bank_html = f"""{make_link("before")}<section id="pfsTableCA_BANKBanking">
        <section>{make_link("My&nbsp; Bills")}</section>
        {make_link("My Bills")}{make_link(" ")}{make_link("New")}</section>{make_link("after")}"""
    card_html = """<div class="credit-accounts">
        <div><div class="account-name"><a>Gold</a></div></div></div>
        <div class="credit-accounts"><div class="account-name">second list</div></div>"""
    overview_rows = [{"html": bank_html}] * 2 + [
        {"html": card_html, "institution": "card"},
        {"html": None},
    ]
    account_rows = [
        {"account_id": account_id, "account_name": " My\tBills"}
        for account_id in (12, 11)
    ]
    result = pages.listed_accounts(
        make_input_df(spark, "overview_pages", overview_rows),
        make_input_df(spark, "accounts", account_rows),
    )
    assert collect_sorted_rows(result) == [
        (1, "bank_a", "My Bills", 2, PULLED_AT, PULLED_AT, 11),
        (1, "bank_a", "New", 2, PULLED_AT, PULLED_AT, None),
        (1, "card", "Gold", 1, PULLED_AT, PULLED_AT, None),
    ]
