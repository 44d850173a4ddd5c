"""Column expressions that parse a message into unquoted text and nested quotes.

A line's quote level is its number of leading ``>`` markers, as in email and Markdown.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++"
# Attribution lines that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(?iu)\b(wrote|writes|said|schrieb|a écrit|escribió)\s?:\s*$"
_SENTENCE_END_PATTERN = r"(?<=[.!?。])\s|\n"


def split_lines(text: Column) -> Column:
    """Split text into line structs of quote ``level`` and ``body`` (without the quote prefix)."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.regexp_count(prefix, F.lit(">")).alias("level")
        return F.struct(
            level, F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body")
        )

    return F.transform(F.split(text, r"\r\n|\r|\n"), parse_line)


def drop_attributions(lines: Column) -> Column:
    """Drop attribution lines such as "Kim wrote:" that precede a more deeply nested quote."""

    def is_attribution(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        is_separator = _is_blank(next_line) & (next_line["level"] <= line["level"])
        quote = F.when(is_separator, F.get(lines, index + 2)).otherwise(next_line)
        return (quote["level"] > line["level"]) & line["body"].rlike(
            _ATTRIBUTION_PATTERN
        )

    return F.filter(
        lines, lambda line, index: ~is_attribution(line, index).eqNullSafe(True)
    )


def extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, collapsing repeated blank lines and trimming outer whitespace."""
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.btrim(
        F.regexp_replace(unquoted, r"\n(?:[ \t]*+\n){2,}+", "\n\n"), F.lit("\n \t")
    )


def group_passages_by_level(lines: Column) -> Column:
    """Return each quote ``level`` present with its normalized sentences as ``passages``.

    Text is lowercased and reduced to letters and digits, so a quote still matches after rewrapping
    or changes to spacing, case or commas.
    """

    def extract_passages(level: Column) -> Column:
        def mask_line(line: Column) -> Column:
            is_included = (line["level"] == level) & ~_is_blank(line)
            return F.when(is_included, line["body"]).otherwise("\n")

        unwrapped = F.lower(F.array_join(F.transform(lines, mask_line), " "))
        sentences = F.regexp_replace(unwrapped, _SENTENCE_END_PATTERN, "\n")
        normalized = F.regexp_replace(sentences, r"[^\p{L}\p{N}\n]+", "")
        return F.array_remove(F.split(normalized, "\n"), "").alias("passages")

    levels = F.array_distinct(lines["level"])
    return F.transform(
        levels, lambda level: F.struct(level.alias("level"), extract_passages(level))
    )


def _is_blank(line: Column) -> Column:
    return F.btrim(line["body"], F.lit(" \t")) == ""
