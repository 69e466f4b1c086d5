"""Row checks: each yields a reject message or null, never removes a row.

A reject category gathers the non-null messages of its checks, in check order,
into ``BLV_MESSAGES_<category>`` and raises ``BLV_ERROR_<category>`` when there
is at least one.  Both are computed with native array functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_MESSAGE = "QUANTITY shouldn't be less or equal to zero"


def null_check(column: str, label: str | None = None) -> Column:
    """``Column <label> is null`` when the column is null."""
    return F.when(F.col(column).isNull(), F.lit(f"Column {label or column} is null"))


def positive_check(column: str = "QUANTITY") -> Column:
    """Flags a count of zero or less; a null count passes."""
    return F.when(F.col(column) <= 0, F.lit(QUANTITY_MESSAGE))


def label_text(column: str) -> Column:
    """A label as text for messages: dates as yyyy-MM-dd, null as ``null``."""
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def unmapped_check(label_column: str, key_column: str) -> Column:
    """A message naming the label that found no dimension key."""
    return F.when(
        F.col(key_column).isNull(),
        F.concat(
            F.lit(f"No mapping found for ({label_column}, {key_column}), unknown value : '"),
            label_text(label_column),
            F.lit("'"),
        ),
    )


def gather(checks: Sequence[Column]) -> Column:
    """The non-null messages of ``checks`` in order; an empty array when there are none.

    Built as a concatenation of one-element or empty arrays, which stays in
    generated code (a lambda-based ``filter`` would be interpreted per row).
    """
    empty = F.array().cast("array<string>")
    if not checks:
        return empty
    return F.concat(*[F.when(check.isNotNull(), F.array(check)).otherwise(empty) for check in checks])


def category_columns(category: str, checks: Sequence[Column]) -> list[Column]:
    """``BLV_ERROR_<category>`` and ``BLV_MESSAGES_<category>`` for one ordered list of checks."""
    messages = gather(checks)
    return [
        (F.size(messages) > 0).alias(f"BLV_ERROR_{category}"),
        messages.alias(f"BLV_MESSAGES_{category}"),
    ]
