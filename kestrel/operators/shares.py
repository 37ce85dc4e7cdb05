"""Dealing rows to tasks in shares that stay as large when a table grows.

A task that aggregates or joins by a nearly unique key holds about as many rows
as it reads, and a compressed file or partition may hold very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task gets on average.
SHARE_ROWS = 250_000


def shares_of(table: DataFrame, rows: int = SHARE_ROWS) -> int:
    """In how many shares to deal out what is made from ``table``, a stored table whose rows are quick to count."""
    return max(1, -(-table.count() // rows))


def dealt(df: DataFrame, shares: int, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task; aggregations and joins by the keys move them no more."""
    return df.repartition(shares, *keys)
