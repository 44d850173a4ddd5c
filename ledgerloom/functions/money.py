"""Parsing, summing and dividing monetary amounts stored as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_MINUS_SIGN = "\N{MINUS SIGN}"
_NUMBER_CHARACTERS = rf"0-9.,$+\-\s{_MINUS_SIGN}"
# Amounts that are always valid, since they have too few digits to overflow.
_SIMPLE_AMOUNT_PATTERN = rf"\A[-{_MINUS_SIGN}]?\$?[0-9][0-9,]{{0,14}}+\.[0-9][0-9]\z"


def zero() -> Column:
    """Return 0.00 as a decimal literal."""
    return F.lit(0).cast(AMOUNT_TYPE)


def parse_money(text: Column | str) -> Column:
    """Parse text such as ``-$1,234.50`` into an amount rounded to cents; null if unparseable.

    The cast validates the syntax. The characters are checked first because the cast would also
    accept non-ASCII digits.
    """
    cleaned = F.replace(text, F.lit(_MINUS_SIGN), F.lit("-"))
    for formatting_char in "$, ":
        cleaned = F.replace(cleaned, F.lit(formatting_char))
    amount = cleaned.try_cast(AMOUNT_TYPE)
    # As a decimal, 1e-99999999 would have a hundred million digits and 1e2147483647 would overflow.
    magnitude = F.abs(cleaned.try_cast("double"))
    scientific_amount = F.when(magnitude < 0.001, zero()).when(magnitude < 1e17, amount)
    return F.when(_contains_only(text, _NUMBER_CHARACTERS), amount).when(
        _contains_only(text, f"{_NUMBER_CHARACTERS}eE"), scientific_amount
    )


def is_unreadable_money(text: Column) -> Column:
    """Return true where `parse_money` is null. A regex fast path avoids most parsing."""
    return F.when(text.rlike(_SIMPLE_AMOUNT_PATTERN), False).otherwise(
        parse_money(text).isNull()
    )


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, zero())


def total(amount: Column | str) -> Column:
    """Return an exact sum aggregate that is 0.00 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(amount)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0.

    Decimal division would keep only a few decimal places of the quotient.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _contains_only(text: Column | str, allowed_chars: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A[{allowed_chars}]+\z"))
