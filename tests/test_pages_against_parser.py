"""Fuzz tests comparing page parsing with a reference built on Python's HTML parser."""

import random
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pytest

from ledgerloom.statements.layouts import LAYOUTS
from ledgerloom.statements.pages import parse_pages
from tests.support import make_input_df, collect_sorted_rows

TABLE_CLASSES = {
    "bank_a": "td-table td-table-border-row td-table-border-column td-margin-bottom-medium",
    "bank_b": "rbc-transaction-list-table",
    "card": "spend-manager-transaction-table",
}
MARK = "ng-star-inserted"
ROLE = "transaction-list-table-transaction"
WITHDRAW = "rbc-transaction-list-withdraw"
DEPOSIT = "rbc-transaction-list-deposit"
TEXTS = [
    "",
    " ",
    "\n\t",
    "&nbsp;",
    "a",
    " b c ",
    "it's",
    '"q"',
    "1 > 0",
    "&lt;td&gt;",
    "&#x1F381;",
]
TEXTS += [
    "&euro;5",
    "View more",
    "<!-- </td><tr> -->",
    "<br>",
    "<script>'</div><td>'</script>",
]


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def classes(self):
        return self.attributes.get("class") or ""

    def find(self, tag, into_tables=True):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag:
                    yield child
                if into_tables or child.tag != "table":
                    yield from child.find(tag, into_tables)

    def texts(self):
        for child in self.children if self.tag != "script" else []:
            yield from child.texts() if isinstance(child, Node) else [child]

    def spaced(self):
        return " ".join("".join(self.texts()).split())


class TreeBuilder(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.open = [Node("page", {})]
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in ("img", "br"):
            self.open.append(node)

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        self.open[-1].children.append(data)


def bank_a_texts(cells):
    if len(cells) != 5:
        return None
    screen_reader_divs = [
        div
        for div in cells[1].find("div")
        if "td-forscreenreader" in div.classes.split()
    ]
    cells[1] = screen_reader_divs[0] if screen_reader_divs else cells[1]
    return ["".join(text.strip() for text in cell.texts()) for cell in cells]


def bank_b_texts(cells):
    cells = [cell for cell in cells if MARK in cell.classes]
    if len(cells) < 5:
        return None
    lines = [div.spaced() for div in cells[1].find("div") if MARK in div.classes]
    withdrawals = cells[2].spaced() if WITHDRAW in cells[2].classes else ""
    deposits = cells[3].spaced() if DEPOSIT in cells[3].classes else ""
    description = " ".join(filter(None, lines))
    return [cells[0].spaced(), description, withdrawals, deposits, cells[4].spaced()]


def card_texts(cells):
    span = next(cells[1].find("span"), None) if len(cells) >= 4 else None
    if span is None:
        return None
    title = next(
        (image.attributes.get("title") or "" for image in cells[1].find("img")), None
    )
    return [cells[0].spaced(), title, span.spaced(), cells[3].spaced()]


def expected_texts(institution, page):
    required_classes = set(TABLE_CLASSES[institution].split())
    tables = TreeBuilder(page).open[0].find("table")
    container = next(
        (table for table in tables if required_classes <= set(table.classes.split())),
        None,
    )
    if container and institution != "bank_a":
        container = next(container.find("tbody", into_tables=False), None)
    rows = list(container.find("tr", into_tables=False)) if container else []
    if institution == "bank_a":
        rows = [row for row in rows[1:] if "td-JShide td-details3" not in row.classes]
    if institution == "bank_b":
        rows = [row for row in rows if row.attributes.get("data-role") == ROLE]
    extract_texts = {
        "bank_a": bank_a_texts,
        "bank_b": bank_b_texts,
        "card": card_texts,
    }[institution]
    return [extract_texts(list(row.find("td", into_tables=False))) for row in rows]


class PageGenerator:
    def __init__(self, institution, seed):
        self.draw = random.Random(seed)
        self.table_classes = TABLE_CLASSES[institution]

    def several(self, make_fragment, *counts):
        return "".join(make_fragment() for _ in range(self.draw.choice(counts)))

    def opening(self, tag, **choices):
        choices |= {
            "data_class": [None, MARK],
            "alt": [None, None, "a > b", "</td><span>"],
        }
        attributes = []
        for name, values in choices.items():
            if (value := self.draw.choice(values)) is not None:
                unquoted_option = [""] if value.replace("-", "").isalnum() else []
                quote = self.draw.choice(['"', "'", *unquoted_option])
                equals = self.draw.choice(["=", " = "])
                attributes.append(
                    f"{name.replace('_', '-')}{equals}{quote}{value}{quote}"
                )
        self.draw.shuffle(attributes)
        name = self.draw.choice([tag, tag.upper()])
        return "<" + self.draw.choice([" ", "\n "]).join([name, *attributes]) + ">"

    def element(self, tag, content, **choices):
        return f"{self.opening(tag, **choices)}{content}</{tag}{self.draw.choice(['', ' '])}>"

    def inline(self, depth):
        kind = self.draw.choice(
            ["text", "text", "img", *["div", "span", "span", "b"] * depth]
        )
        if kind == "text":
            return self.draw.choice(TEXTS)
        if kind == "img":
            return self.opening("img", title=[None, "", " A &amp;  B", "Pets"])
        content = self.several(lambda: self.inline(depth - 1), 0, 1, 3)
        classes = [None, MARK, "x td-forscreenreader", "td-forscreenreader2"]
        return self.element(kind, content, **{"class": classes})

    def cell(self):
        content = self.several(lambda: self.inline(2), 0, 1, 2, 3)
        nested_table = self.table() if self.draw.random() < 0.01 else ""
        classes = [None, *[MARK, f"{WITHDRAW} {MARK}", f"{MARK} {DEPOSIT}"] * 4]
        return self.element("td", content + nested_table, **{"class": classes})

    def row(self):
        classes = [None, "line", "td-details3", "a td-JShide td-details3"]
        roles = [None, f"{ROLE}-x", ROLE, ROLE, ROLE]
        cells = self.several(self.cell, 0, 3, 4, 5, 5, 5, 6)
        return self.element("tr", cells, data_role=roles, **{"class": classes}) + "\n"

    def section(self):
        tag = self.draw.choice(["thead", "tbody", "tbody", "tbody"])
        return self.element(tag, self.several(self.row, 0, 2, 5))

    def table(self):
        classes = [
            f"{self.table_classes}-x",
            self.table_classes,
            f"wide {self.table_classes}",
        ]
        return self.element(
            "table", self.several(self.section, 0, 1, 2, 3), **{"class": classes}
        )


@pytest.mark.parametrize("institution", LAYOUTS)
def test_random_pages_match_reference_parser(spark, institution):
    generator = PageGenerator(institution, seed=7)
    pages = [generator.several(generator.table, 1, 2, 3) for _ in range(300)]
    rows = [
        {"page_no": page_no, "institution": institution, "html": page}
        for page_no, page in enumerate(pages)
    ]
    parsed_df = parse_pages(
        make_input_df(spark, "statement_pages", rows), [LAYOUTS[institution]]
    )
    expected = [expected_texts(institution, page) for page in pages]
    assert sum(texts is not None for page in expected for texts in page) > 100
    assert [
        texts
        for _, texts in collect_sorted_rows(
            parsed_df.select("page_no", "candidates.texts")
        )
    ] == expected
