"""Joins of the sales fact to its dimensions.

Dimensions are joined with inner equi-joins on exact text: unmatched fact rows
drop and repeated dimension keys multiply fact rows, exactly as SQL does. No
dimension is de-duplicated silently.

A dimension is broadcast only after its size has been checked: one aggregate
over the projected, filtered dimension counts its rows and the bytes of its
values. Above either bound the join is left to the planner
(sort-merge, or a broadcast that adaptive execution chooses from measured
shuffle sizes, with skewed partitions split).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds on a dimension sent whole to every executor: rows, and bytes of its values.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
# Bytes counted per value of a fixed-width column, and per row of overhead.
FIXED_VALUE_BYTES = 8
ROW_OVERHEAD_BYTES = 16


def _value_bytes(dim: DataFrame) -> Column:
    sizes = []
    for field in dim.schema.fields:
        name = field.dataType.typeName()
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif name == "array":
            sizes.append(4 * FIXED_VALUE_BYTES * F.greatest(F.size(F.col(field.name)), F.lit(1)))
        else:
            sizes.append(F.lit(FIXED_VALUE_BYTES))
    return reduce(lambda a, b: a + b, sizes, F.lit(ROW_OVERHEAD_BYTES))


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the dimension has at most ``max_rows`` rows and ``max_bytes`` of values.

    Measured by a plain aggregate: every task sends one row, however large the dimension is.
    """
    rows, size = dim.agg(F.count(F.lit(1)), F.sum(_value_bytes(dim))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def fit_broadcast_all(dims: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> list[bool]:
    """``fits_broadcast`` for several dimensions, measured together in one job."""
    if not dims:
        return []
    parts = [d.agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("rows"),
                  F.sum(_value_bytes(d)).alias("size"))
             for i, d in enumerate(dims)]
    measured = {r["i"]: (r["rows"], r["size"] or 0)
                for r in reduce(DataFrame.unionByName, parts).collect()}
    return [measured[i][0] <= max_rows and measured[i][1] <= max_bytes
            for i in range(len(dims))]


def dimension(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
              max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The dimension with a broadcast hint if its size check passes, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim


def join_inner(fact: DataFrame, dim: DataFrame, on: str | list[str],
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner equi-join of a fact to one dimension."""
    return fact.join(dimension(dim, max_rows), on=on, how="inner")


def join_star(fact: DataFrame, dims: list[tuple[DataFrame, str | list[str]]],
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Chains inner joins from the fact to each ``(dimension, keys)`` in turn.

    All dimensions are size-checked in one job; each that passes is broadcast.
    """
    fits = fit_broadcast_all([d for d, _ in dims], max_rows)
    out = fact
    for (dim, on), small in zip(dims, fits):
        out = out.join(F.broadcast(dim) if small else dim, on=on, how="inner")
    return out


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on all keys where NULL equals NULL."""
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def join_aggregates(coarse: DataFrame, fine: DataFrame, keys: list[str]) -> DataFrame:
    """Joins a coarse aggregate to a finer one on their shared keys.

    Coarse values repeat on every fine row of their group. Keys compare with
    NULL equal to NULL, since NULL is a valid group value in both inputs.
    """
    other = [c for c in coarse.columns if c not in keys]
    c = coarse.alias("coarse")
    f = fine.alias("fine")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"fine.{k}").eqNullSafe(F.col(f"coarse.{k}")) for k in keys])
    return (f.join(c, cond, "inner")
            .select(*[F.col(f"fine.{k}").alias(k) for k in keys],
                    *[F.col(f"coarse.{o}") for o in other],
                    *[F.col(f"fine.{o}") for o in fine.columns if o not in keys]))


def aggregate_through(fact: DataFrame, dim: DataFrame, on: str, group_keys: list[str],
                      sums: list[str], rows_name: str = "rows",
                      max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Sums over ``fact ⋈ dim`` (inner on ``on``, repeated keys multiplying) per group.

    ``group_keys`` may come from either side; each column of ``sums`` (a fact
    column) is summed as SQL does (NULL when the group has no value) and
    ``rows_name`` counts the joined rows. A dimension that passes the size check
    is broadcast and the fact streams through it. A larger one is collapsed to
    its key multiplicities and the fact to partial sums per join key before the
    shuffle join, so the join moves one row per (key, fact group) instead of
    every line, and a hot key is pre-summed in every task.
    """
    fact_keys = [k for k in group_keys if k in fact.columns and k != on]
    dim_keys = [k for k in group_keys if k not in fact_keys and k != on]
    side = dim.select(on, *dim_keys)
    if fits_broadcast(side, max_rows, max_bytes):
        rows = fact.join(F.broadcast(side), on, "inner")
        return rows.groupBy(*group_keys).agg(*[F.sum(c).alias(c) for c in sums],
                                             F.count(F.lit(1)).alias(rows_name))
    partial = (fact.where(F.col(on).isNotNull())
               .groupBy(on, *fact_keys)
               .agg(*[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("__rows")))
    multiplicity = (side.where(F.col(on).isNotNull())
                    .groupBy(on, *dim_keys).agg(F.count(F.lit(1)).alias("__k")))
    joined = partial.join(multiplicity, on, "inner")
    return joined.groupBy(*group_keys).agg(
        *[F.sum(F.col(c) * F.col("__k")).alias(c) for c in sums],
        F.sum(F.col("__rows") * F.col("__k")).alias(rows_name))
