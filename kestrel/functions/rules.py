"""Row-level validation rules for the raw retail and school tables.

Every rule is a boolean Column that is true when a non-null value *breaks*
the rule; a null value never breaks a value rule (only explicit not-null
rules look at nulls).  Patterns end in ``\\z`` rather than ``$`` because a
Java ``$`` would accept a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal amount written with unsigned digits and an optional fraction.
AMOUNT_PATTERN = r"^\d+(\.\d+)?\z"
# A personal name: a letter then letters only, Latin or Cyrillic, any case.
PERSON_NAME_PATTERN = r"(?iu)^[A-ZА-Я][a-zа-я]+\z"
# An email: local part of letters, digits, _ - or ., one @, domain labels each
# followed by a dot, then a last label of 2-4 letters or 1-3 digits.
EMAIL_PATTERN = r"(?i)^[a-z0-9_.\-]+@([a-z0-9\-]+\.)+([a-z]{2,4}|[0-9]{1,3})\z"
# A Russian mobile number: +7 then ten digits.
PHONE_PATTERN = r"^\+7\d{10}\z"
# Text made only of digits and the characters + _ @ . - (not a product name).
CODE_LIKE_PATTERN = r"^[\d+_@.\-]+\z"
# Digits only.
DIGITS_PATTERN = r"^\d+\z"


def _breaks(col: Column, pattern: str) -> Column:
    return col.isNotNull() & ~col.rlike(pattern)


def is_amount(col: Column) -> Column:
    """True for a well-formed unsigned decimal amount (null is not an amount)."""
    return col.isNotNull() & col.rlike(AMOUNT_PATTERN)


def breaks_amount(col: Column) -> Column:
    return _breaks(col, AMOUNT_PATTERN)


def is_person_name(col: Column) -> Column:
    return col.isNull() | col.rlike(PERSON_NAME_PATTERN)


def breaks_person_name(col: Column) -> Column:
    return _breaks(col, PERSON_NAME_PATTERN)


def is_email(col: Column) -> Column:
    return col.isNull() | col.rlike(EMAIL_PATTERN)


def breaks_email(col: Column) -> Column:
    return _breaks(col, EMAIL_PATTERN)


def is_phone(col: Column) -> Column:
    return col.isNull() | col.rlike(PHONE_PATTERN)


def breaks_phone(col: Column) -> Column:
    return _breaks(col, PHONE_PATTERN)


def is_product_name(col: Column) -> Column:
    """A product name may hold anything except only digits and + _ @ . -.

    Leading and trailing spaces are ignored.
    """
    return col.isNull() | ~F.trim(col).rlike(CODE_LIKE_PATTERN)


def breaks_product_name(col: Column) -> Column:
    return col.isNotNull() & F.trim(col).rlike(CODE_LIKE_PATTERN)


def is_digits(col: Column) -> Column:
    """Digits only, ignoring leading and trailing spaces."""
    return col.isNull() | F.trim(col).rlike(DIGITS_PATTERN)


def breaks_digits(col: Column) -> Column:
    return col.isNotNull() & ~F.trim(col).rlike(DIGITS_PATTERN)


def broken_rules(checks: list[tuple[str, Column]]) -> Column:
    """An array with the name of every broken rule, in the order given.

    ``checks`` pairs a rule name with a Column that is true when the rule is
    broken.  All rules are evaluated in one projection, so a table is scanned
    once however many rules it has.
    """
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))
