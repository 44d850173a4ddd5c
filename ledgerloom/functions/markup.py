"""Element and text extraction from saved HTML using Spark's regex functions.

An element is represented as a string: its opening tag followed by its content. The patterns match
tag by tag using possessive groups, which avoids backtracking and stack growth on long pages. They
are never passed to ``split``, which would recompile them for every row.

The patterns support a limited nesting depth. Deeper elements fall back to tokenizing and counting
tags, so depth affects performance but never the result.
"""

import html
import html.entities
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import empty_to_null

# Maximum nesting depth of same-name elements that the patterns handle without the fallback.
_MAX_PATTERN_DEPTH = 8

# Rows and cells may omit their closing tag. They end at the next of these tags in the same table.
_TERMINATING_TAG_PATTERNS = {"tr": "t(?:r|head|body|foot|able)", "td": "t(?:d|h|able)"}

# Matches from inside a tag to its end, ignoring any quoted ">".
_TAG_REMAINDER_PATTERN = (
    r"""(?>[^>"']*)(?:(?>"[^"]*"|(?<=[=\s])'[^']*'|["'])[^>"']*)*+>"""
)
_NON_RENDERED_PATTERN = (
    r"!--(?s:.*?)-->|s(?:cript[\s>](?s:.*?)</script|tyle[\s>](?s:.*?)</style)\s*>"
)
# Matches the markup after an opening "<": a whole comment, script or style, or else a single tag.
_MARKUP_PATTERN = f"(?i:{_NON_RENDERED_PATTERN}|[a-z/!?]{_TAG_REMAINDER_PATTERN})"
_WHITESPACE_PATTERN = r"[\h\v]"
_ENTITY_PATTERN = r"\A&(#[0-9]+;?|#[xX]\p{XDigit}+;?|\p{Alnum}+;?)"

# All named HTML entities are serialized into one string, which is far cheaper in a query plan than
# a map literal of this size. Entities are bucketed by name hash, so a lookup scans only one bucket.
_NUM_ENTITY_BUCKETS = 256
_LIST_END, _ENTRY, _MEANS = "\x1d", "\x1e", "\x1f"


def _build_entity_buckets() -> list[str]:
    buckets = [""] * _NUM_ENTITY_BUCKETS
    for name, character in html.entities.html5.items():
        buckets[
            zlib.crc32(name.encode()) % _NUM_ENTITY_BUCKETS
        ] += f"{_ENTRY}{name}{_MEANS}{character}"
    return buckets


_NAMED_ENTITIES = _LIST_END.join(_build_entity_buckets())

# HTML decodes the numeric entities 128 to 159 as Windows-1252 characters.
_LEGACY_CODES = "".join(map(chr, range(128, 160)))
_LEGACY_CHARACTERS = "".join(html.unescape(f"&#{ord(code)};") for code in _LEGACY_CODES)


def has_element(page: Column, tag: str, condition: str = "") -> Column:
    """Check whether the page contains a matching element.

    Conditions in this module come from `has_class`, `class_contains` or `attribute_equals`.
    """
    return page.rlike(
        rf"(?i)\A{_skip_to_element_pattern(tag, condition)}{_opening_tag_pattern(tag)}"
    )


def select_first(parent: Column, tag: str, condition: str = "") -> Column:
    """Return the first matching element, or null if there is none."""
    return F.get(
        _extract_elements(
            parent,
            rf"\A{_skip_to_element_pattern(tag, condition)}({_element_pattern(tag)})",
        ),
        0,
    )


def select_by_id(parent: Column, element_id: str) -> Column:
    """Return the first element with the given id, regardless of tag, or null if there is none."""
    skip_pattern = _skip_to_element_pattern(
        r"[^\s/>]+", attribute_equals("id", element_id)
    )
    element = _opening_tag_pattern(r"(?<name>[^\s/>]+)") + _content_pattern(r"\k<name>")
    return F.get(_extract_elements(parent, rf"\A{skip_pattern}({element})"), 0)


def select_all(parent: Column, tag: str, condition: str = "") -> Column:
    """Return all matching descendants of an element in document order."""
    skip_pattern = (
        rf"(?:\A<{_MARKUP_PATTERN})?+{_skip_to_element_pattern(tag, condition)}"
    )
    return _extract_elements(
        parent,
        rf"\G{skip_pattern}(?=({_element_pattern(tag)})){_opening_tag_pattern(tag)}",
    )


def select_table_rows(
    page: Column,
    table_condition: str,
    row_condition: str = "",
    first_body_only: bool = False,
) -> Column:
    """Return the rows of the first table matching ``table_condition``, excluding nested tables.

    The page is scanned once: the first match enters the table, and each later match resumes after
    the previous row, until the table or its body ends.
    """
    start_pattern = _skip_to_element_pattern(
        "table", table_condition
    ) + _opening_tag_pattern("table")
    boundary_tags = "table"
    if first_body_only:
        start_pattern += _skip_within_table_pattern(
            "tbody", "", boundary_tags
        ) + _opening_tag_pattern("tbody")
        boundary_tags = "table|tbody|tfoot"
    skip_pattern = _skip_within_table_pattern("tr", row_condition, boundary_tags)
    row_pattern = (
        rf"\G(?:(?!\A)|\A{start_pattern}){skip_pattern}({_element_pattern('tr')})"
    )
    return _extract_captures(_limit_table_nesting(page, table_condition), row_pattern)


def select_row_cells(row: Column, condition: str = "") -> Column:
    """Return the ``td`` cells of a table row, excluding those of nested tables."""
    return _extract_captures(
        row,
        rf"\G{_skip_within_table_pattern('td', condition, 'table')}({_element_pattern('td')})",
    )


def has_class(*names: str) -> str:
    """Build a condition matching elements that have all the given classes, in any order."""
    return "".join(
        _class_pattern(rf"""(?<=["'\s=])\Q{name}\E["'\s>]""") for name in names
    )


def class_contains(substring: str) -> str:
    """Build a condition matching elements whose class attribute contains the substring."""
    return _class_pattern(rf"\Q{substring}\E")


def attribute_equals(name: str, value: str) -> str:
    """Build a condition matching elements whose attribute has exactly the given value."""
    escaped = rf"\Q{value}\E"
    return rf"""(?={_attribute_prefix_pattern(name)}(?-i:"{escaped}"|'{escaped}'|{escaped}[\s>]))"""


def matches_condition(element: Column, condition: str) -> Column:
    """Check whether the element itself matches a condition."""
    return element.rlike(rf"(?i)\A<[^\s/>]++{condition}")


def get_attribute(element: Column, name: str) -> Column:
    """Return an attribute's value with entities decoded, or an empty string if it is missing."""
    value_pattern = r"""["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    pattern = rf"(?i)\A<[^\s/>]++{_attribute_prefix_pattern(name)}{value_pattern}"
    return decode_entities(F.regexp_extract(element, pattern, 1))


def spaced_text(element: Column) -> Column:
    """Extract an element's text, collapsing whitespace as a browser would."""
    return normalize_whitespace(
        decode_entities(F.regexp_replace(element, f"<{_MARKUP_PATTERN}", ""), element)
    )


def packed_text(element: Column) -> Column:
    """Strip each of an element's text nodes and concatenate them without a separator."""
    nodes = _extract_captures(
        element, rf"\G(?:<{_MARKUP_PATTERN})*+((?:[^<]+|<(?!{_MARKUP_PATTERN}))++)"
    )
    return F.array_join(
        F.transform(nodes, lambda node: strip(decode_entities(node))), ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace or non-breaking spaces to one space."""
    return F.trim(F.regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " "))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including non-breaking spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def decode_entities(text: Column, source: Column | None = None) -> Column:
    """Decode named and numeric HTML entities, leaving unknown names unchanged.

    Most values have no entities. Checking for them in ``source``, the column that ``text`` is
    derived from, avoids evaluating ``text`` twice.
    """
    pieces = _extract_captures(text, "(&[^&]*|[^&]+)")
    decoded = F.array_join(F.transform(pieces, _decode_leading_entity), "")
    return F.when(
        (text if source is None else source).contains("&"), decoded
    ).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY_PATTERN, 1)
    character = (
        F.when(entity == "", None)
        .when(piece.startswith("&#"), _decode_numeric_entity(entity))
        .otherwise(_decode_named_entity(entity))
    )
    return F.coalesce(
        F.concat(character, F.regexp_replace(piece, _ENTITY_PATTERN, "")), piece
    )


def _decode_named_entity(entity: Column) -> Column:
    key = F.concat(F.lit(_ENTRY), entity, F.lit(_MEANS))
    buckets = F.split(F.lit(_NAMED_ENTITIES), _LIST_END)
    bucket = F.get(
        buckets, (F.crc32(entity.cast("binary")) % _NUM_ENTITY_BUCKETS).cast("int")
    )
    after_key = F.call_function("substring_index", bucket, key, F.lit(-1))
    return empty_to_null(F.substring_index(after_key, _ENTRY, 1))


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"\A#([0-9]+)", 1)
    hexadecimal = F.regexp_extract(entity, r"\A#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code_point = F.coalesce(F.conv(hexadecimal, 16, 10), decimal).try_cast("int")
    is_valid = ((code_point > 0) & (code_point < 0xD800)) | (
        (code_point > 0xDFFF) & (code_point <= 0x10FFFF)
    )
    character = F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
    character = F.translate(character, _LEGACY_CODES, _LEGACY_CHARACTERS)
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")


def _extract_captures(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?i){pattern}"), 1)


def _extract_elements(text: Column, pattern: str) -> Column:
    """Extract the elements a pattern captures, truncating each at its matching closing tag."""
    overrun_pattern = (
        rf"(?is)\A<([^\s/>]++)(?>.*?<\1[\s/>]){{{_MAX_PATTERN_DEPTH + 1}}}"
    )

    def truncate_element(element: Column) -> Column:
        truncated = F.array_join(_split_element_by_tag(element)["text"], "")
        return F.when(element.rlike(overrun_pattern), truncated).otherwise(element)

    return F.transform(_extract_captures(text, pattern), truncate_element)


def _limit_table_nesting(page: Column, table_condition: str) -> Column:
    """Return the page or, if nesting is too deep, the matching table with inner tables renamed.

    Renaming tables beyond the second level is safe because only their content matters.
    """
    skip_pattern = rf"\A{_skip_to_element_pattern('table', table_condition)}"
    has_many_tables = page.rlike(rf"(?is)\A(?>.*?<table){{{_MAX_PATTERN_DEPTH + 2}}}")
    exceeds_max_depth = has_many_tables & page.rlike(
        rf"(?i){skip_pattern}{_element_pattern('table')}\z"
    )

    def rename_nested_tag(piece: Column) -> Column:
        renamed = F.regexp_replace(piece["text"], r"\A</?+", "$0nested-")
        return F.when(piece["depth"] > 2, renamed).otherwise(piece["text"])

    def flatten_table(element: Column) -> Column:
        return F.array_join(
            F.transform(_split_element_by_tag(element), rename_nested_tag), ""
        )

    remaining_html = F.regexp_replace(page, f"(?i){skip_pattern}", "")
    return F.when(
        exceeds_max_depth, _evaluate_once(remaining_html, flatten_table)
    ).otherwise(page)


def _split_element_by_tag(element: Column) -> Column:
    """Split an element before each same-name tag, stopping at its matching closing tag.

    Returns structs with ``text`` and ``depth``. A tag's depth is derived from its index among all
    same-name tags and its rank among just the opening or just the closing tags.
    """
    pattern_template = rf"(?i)\G(</?NAME{_TAG_REMAINDER_PATTERN}(?:{_text_or_tag_pattern(unless=r'/?NAME[\s/>]')})*+)"
    escaped_tag = F.concat(
        F.lit(r"\Q"), F.regexp_extract(element, r"\A<([^\s/>\\]+)", 1), F.lit(r"\E")
    )
    raw_tokens = F.regexp_extract_all(
        element, F.replace(F.lit(pattern_template), F.lit("NAME"), escaped_tag), 1
    )

    def select_tags_with_depth(tokens: Column, is_closing: bool) -> Column:
        def add_depth(token: Column, rank: Column) -> Column:
            tag_balance = rank - (token["place"] - rank)
            return token.withField(
                "depth", -tag_balance if is_closing else tag_balance + 1
            )

        matching_tokens = F.filter(
            tokens, lambda token: token["text"].startswith("</") == is_closing
        )
        return F.transform(matching_tokens, add_depth)

    def truncate_at_closing_tag(tokens: Column) -> Column:
        opening_tags = select_tags_with_depth(tokens, False)
        closing_tags = select_tags_with_depth(tokens, True)
        end_index = F.get(F.filter(closing_tags, lambda token: token["depth"] == 1), 0)[
            "place"
        ]
        sorted_tokens = F.sort_array(F.concat(opening_tags, closing_tags))
        return F.slice(sorted_tokens, 1, F.coalesce(end_index, F.size(tokens)))

    indexed_tokens = F.transform(
        raw_tokens,
        lambda text, index: F.struct(index.alias("place"), text.alias("text")),
    )
    return _evaluate_once(indexed_tokens, truncate_at_closing_tag)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a value, evaluating the value once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _class_pattern(pattern: str) -> str:
    return rf"""(?={_attribute_prefix_pattern("class")}(?:["'][^"']*?|[^\s>"']*?)(?-i:{pattern}))"""


def _attribute_prefix_pattern(name: str) -> str:
    """Build a pattern for everything between a tag name and the given attribute's value."""
    other_attribute = (
        rf"""(?!{name}[\s=/>])[^\s=/>]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?"""
    )
    return rf"(?:[\s/]*+{other_attribute})*+[\s/]*{name}\s*=\s*+"


def _skip_to_element_pattern(tag: str, condition: str) -> str:
    """Build a pattern for everything before the next matching element."""
    non_matching = _text_or_tag_pattern(unless=rf"{tag}(?=[\s/>]){condition}")
    return f"(?:{non_matching})*+"


def _skip_within_table_pattern(tag: str, condition: str, boundary_tags: str) -> str:
    """Like `_skip_to_element_pattern`, but skip nested tables and stop at ``boundary_tags``."""
    return _skip_nested_tables_pattern(
        until=rf"{tag}(?=[\s/>]){condition}|/?(?:{boundary_tags})[\s/>]"
    )


def _skip_nested_tables_pattern(until: str) -> str:
    return rf"(?:{_text_or_tag_pattern(unless=until)}|{_element_pattern('table')}</table\s*>)*+"


def _opening_tag_pattern(tag: str) -> str:
    return rf"<{tag}(?=[\s/>]){_TAG_REMAINDER_PATTERN}"


def _element_pattern(tag: str) -> str:
    if tag not in _TERMINATING_TAG_PATTERNS:
        return _opening_tag_pattern(tag) + _content_pattern(tag)
    return _opening_tag_pattern(tag) + _skip_nested_tables_pattern(
        until=rf"/?(?:{_TERMINATING_TAG_PATTERNS[tag]})[\s/>]"
    )


def _content_pattern(tag: str) -> str:
    """Build a pattern for the content between an opening tag and its matching closing tag.

    Beyond `_MAX_PATTERN_DEPTH` it matches to the end of the text, and the caller must count tags.
    """
    non_nesting = _text_or_tag_pattern(unless=rf"/?{tag}[\s/>]")
    content = f"(?:{non_nesting}|<{tag}(?s:.*+))*+"
    for _ in range(_MAX_PATTERN_DEPTH):
        content = rf"(?:{non_nesting}|<{tag}{_TAG_REMAINDER_PATTERN}{content}(?:</{tag}\s*>|\z))*+"
    return content


def _text_or_tag_pattern(unless: str) -> str:
    """Build a pattern for a run of text or one whole tag that does not begin with ``unless``."""
    return f"[^<]+|<(?!{unless}){_MARKUP_PATTERN}?"
