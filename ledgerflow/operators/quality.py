"""Data-quality checks: orphaned keys, duplicate keys, exact copies, unreadable text.

Checks return the offending rows or keys as DataFrames, never a driver-side
list, so they scale with the data; a verdict is ``isEmpty()`` on the result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    PLAIN_DECIMAL_PATTERN,
    WHOLE_NUMBER_PATTERN,
    is_blank,
    sale_time,
)
from ledgerflow.operators.joins import dimension


def foreign_key_check(child: DataFrame, parent: DataFrame, on: str,
                      parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (exact text); NULL keys pass.

    The parent side is reduced to its distinct keys before the anti-join.
    """
    keys = parent.select(F.col(parent_key or on).alias(on)).where(F.col(on).isNotNull()).distinct()
    return child.where(F.col(on).isNotNull()).join(dimension(keys), on, "left_anti")


def duplicate_keys(df: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Keys with more than one non-NULL value row, and that count (NULL keys ignored)."""
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows stored more than once (all columns, NULL equal to NULL), with their count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def unreadable(c: str | Column, kind: str) -> Column:
    """True when text is neither blank nor readable as ``kind``.

    Kinds: ``time`` (a real ``yyyy-MM-dd[ HH:mm:ss]`` instant), ``whole`` (a plain
    decimal with a whole value) and ``decimal`` (a plain dot decimal).
    """
    col = F.col(c) if isinstance(c, str) else c
    if kind == "time":
        bad = sale_time(col).isNull()
    elif kind == "whole":
        bad = ~F.trim(col).rlike(WHOLE_NUMBER_PATTERN)
    elif kind == "decimal":
        bad = ~F.trim(col).rlike(PLAIN_DECIMAL_PATTERN)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return ~is_blank(col) & bad


def any_unreadable(checks: list[tuple[str, str]]) -> Column:
    """True when any field fails its check; unlike ``failing_fields`` it is compiled."""
    return reduce(or_, [unreadable(c, kind) for c, kind in checks])


def failing_fields(checks: list[tuple[str, str]]) -> Column:
    """Array of the names of the fields that fail their check, in the given order."""
    return F.filter(
        F.array(*[F.when(unreadable(c, kind), F.lit(c)) for c, kind in checks]),
        lambda x: x.isNotNull())
