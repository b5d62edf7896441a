"""Cleaning operators: column binding, spacer removal, strict reading, gap filling, stacking.

These are the frame-level steps of a spreadsheet load once rows have a fixed
schema: rename columns by position, take names from a target table, drop
headerless spacer columns, read text strictly or leniently, fill gaps, and
stack frames by column name.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (
    PLAIN_DECIMAL_PATTERN,
    WHOLE_NUMBER_PATTERN,
    plain_decimal,
    sale_time,
    whole_number,
)

# Name given to a column whose header cell is blank.
UNNAMED_PATTERN = r"^Unnamed"


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Replaces all column names by position; the widths must agree."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns cannot take {len(names)} names")
    return df.toDF(*names)


def conform_to_table(spark: SparkSession, df: DataFrame, target: str, skip: int = 1,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Names and types of a catalog table, less its first ``skip`` columns, bound by position.

    Columns named in ``keep`` come last in ``df`` and stay as they are.
    """
    fields = spark.table(target).schema.fields[skip:]
    named = rename_positional(df, [*(f.name for f in fields), *keep])
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields], *keep)


def drop_columns_matching(df: DataFrame, pattern: str = UNNAMED_PATTERN) -> DataFrame:
    """Drops columns whose name matches the pattern, even when they hold data."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def to_number(c: str | Column, dtype: str = "bigint", strict: bool = True) -> Column:
    """Number from text: whole numbers for integer types, dot decimals otherwise.

    Blank text is NULL. Other unreadable text fails the query when ``strict``
    and is NULL otherwise. Only text that gave no number is looked at again.
    """
    col = F.col(c) if isinstance(c, str) else c
    whole = dtype in ("bigint", "long", "int", "integer")
    value = whole_number(col) if whole else plain_decimal(col, dtype)
    pattern = WHOLE_NUMBER_PATTERN if whole else PLAIN_DECIMAL_PATTERN
    if not strict:
        return value
    bad = col.isNotNull() & (F.trim(col) != F.lit("")) & ~F.trim(col).rlike(pattern)
    return F.coalesce(value.cast(dtype), F.when(
        bad, F.raise_error(F.concat(F.lit("unreadable number: "), col))))


def to_timestamp(c: str | Column, strict: bool = True) -> Column:
    """Sale time from text; unreadable non-blank text fails when ``strict``, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    if not strict:
        return sale_time(col)
    filled = col.isNotNull() & (F.trim(col) != F.lit(""))
    return F.coalesce(sale_time(col), F.when(
        filled, F.raise_error(F.concat(F.lit("unreadable time: "), col))))


def fill_missing(df: DataFrame, value, cols: list[str]) -> DataFrame:
    """Fills NULLs of the given columns with a value (0 in matrices, '' in total rows)."""
    return df.fillna(value, subset=cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stacks frames by column name, keeping duplicates and padding missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


__all__ = ["rename_positional", "conform_to_table", "drop_columns_matching", "to_number",
           "to_timestamp", "fill_missing", "union_all", "UNNAMED_PATTERN"]
