"""Parsing run-log messages that report rows read from and written to relations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Messages counting rows: 'fetch done: N rows <- R' (read) and 'load done: N rows -> R' (write).
READ_PATTERN = r"^fetch done: ([0-9]+) rows <- (.*)\z"
WRITE_PATTERN = r"^load done: ([0-9]+) rows -> (.*)\z"


def row_count_direction(msg: Column) -> Column:
    """'read', 'write', or null for any other message (including a non-numeric count)."""
    return F.when(msg.rlike(READ_PATTERN), F.lit("read")).when(msg.rlike(WRITE_PATTERN), F.lit("write"))


def _extract(msg: Column, group: int) -> Column:
    return F.when(msg.rlike(READ_PATTERN), F.regexp_extract(msg, READ_PATTERN, group)).when(
        msg.rlike(WRITE_PATTERN), F.regexp_extract(msg, WRITE_PATTERN, group)
    )


def row_count_digits(msg: Column) -> Column:
    """The count N as text, null unless the message reports rows."""
    return _extract(msg, 1)


def row_count_relation(msg: Column) -> Column:
    """The relation R, taken exactly as the rest of the line."""
    return _extract(msg, 2)
