"""Statement date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNPARSEABLE_FORMAT = "unreadable"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"

# Supported statement date formats, in the order they are tried. Each name maps to a regex that
# the whole string must match and the Spark datetime pattern that parses it.
DATE_FORMATS = {
    "short": (f"[A-Za-z]{{3}} [0-9]{{1,2}}, {_YEAR_PATTERN}", "MMM d, yyyy"),
    "long": (f"[A-Za-z]{{4,9}} [0-9]{{1,2}}, {_YEAR_PATTERN}", "MMMM d, yyyy"),
    "iso": (f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}", "yyyy-MM-dd"),
    "day_first": (f"[0-9]{{1,2}} [A-Za-z]{{3}} {_YEAR_PATTERN}", "d MMM yyyy"),
    "slash": (f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}", "M/d/yyyy"),
}

# Short-format dates that are always valid, since days 1 to 28 exist in every month.
_SIMPLE_DATE_PATTERN = r"\A(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?:1\d|2[0-8]|0?[1-9]), 20\d\d\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_statement_date(text: Column, form: str = "short") -> Column:
    """Parse a date strictly in one format, by default ``Jul 2, 2023``; null if unparseable."""
    regex, datetime_pattern = DATE_FORMATS[form]
    return F.when(text.rlike(rf"\A{regex}\z"), F.try_to_date(text, datetime_pattern))


def is_unreadable_date(text: Column) -> Column:
    """Return true where `parse_statement_date` is null. A regex fast path avoids most parsing."""
    return F.when(text.rlike(_SIMPLE_DATE_PATTERN), False).otherwise(
        parse_statement_date(text).isNull()
    )


def parse_any_date(text: Column) -> Column:
    """Parse a date in any supported format into a struct of ``date`` and ``form``.

    The struct is null if no format matches. Its ``date`` is null for an invalid calendar date.
    """
    trimmed = F.trim(text)
    candidates = [
        F.when(
            trimmed.rlike(rf"\A{regex}\z"),
            F.struct(
                F.try_to_date(trimmed, datetime_pattern).alias("date"),
                F.lit(form).alias("form"),
            ),
        )
        for form, (regex, datetime_pattern) in DATE_FORMATS.items()
    ]
    return F.coalesce(*candidates)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for range frames and month differences."""
    return F.year(day) * 12 + F.month(day)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
