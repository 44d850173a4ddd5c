"""String helpers for empty values, name sanitization and file labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, preserving whitespace."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def safe_name(name: Column | str) -> Column:
    """Replace each character that is not an ASCII letter or digit with ``_``."""
    return F.regexp_replace(name, "[^A-Za-z0-9]", "_")


def format_date_range(
    first_date: Column | str, last_date: Column | str, unknown: str | None = None
) -> Column:
    """Format two dates as a label such as ``20240714_to_20240418``.

    A null date is replaced with ``unknown`` if provided; otherwise the whole label is null.
    """
    formatted_dates = [
        F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit(unknown))
        for day in (first_date, last_date)
    ]
    return F.concat(formatted_dates[0], F.lit("_to_"), formatted_dates[1])
