"""Parsing of the retail time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd.MM.yyyy HH:mm:ss with a real hour, minute and second.
RECEIPT_TS_PATTERN = r"^(\d{2})\.(\d{2})\.(\d{4}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def parse_receipt_ts(col: Column) -> Column:
    """``dd.MM.yyyy HH:mm:ss`` text to a timestamp without time zone.

    Other layouts and impossible calendar dates (``30.02.2022``) give null.
    Building the value from its fields keeps it independent of the session
    time zone.
    """
    def part(pos: int, length: int) -> Column:
        # Fixed positions are safe once the whole text matched the pattern.
        return F.substring(col, pos, length).cast("int")

    return F.when(
        col.rlike(RECEIPT_TS_PATTERN),
        F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2),
                                 part(12, 2), part(15, 2), part(18, 2)),
    )
