"""The text-reading rules of ``ledgerflow.functions.parsing`` as DuckDB SQL text.

The reference SQL beside each plan restates what a query returns in plain
SQL over the raw tables, so that tests can compare the Spark plan with an
independent engine. These helpers keep those statements short.
"""

from __future__ import annotations


def whole_sql(c: str) -> str:
    """Whole number read from text, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+', 0) AS BIGINT) END)")


def decimal_sql(c: str) -> str:
    """Plain dot decimal read from text as DECIMAL(18,2), else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END)")


def time_sql(c: str) -> str:
    """Sale time read from ``yyyy-MM-dd[ HH:mm:ss]`` text, else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST({c} AS TIMESTAMP) END)")


def month_sql(c: str) -> str:
    return f"strftime({time_sql(c)}, '%Y-%m')"


def list_price_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return (f"COALESCE({decimal_sql(p + 'price_start')}, {decimal_sql(p + 'price_start2')}, "
            f"{decimal_sql(p + 'price_test')})")


def blank_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def share_sql(v: str, total: str) -> str:
    return (f"(CASE WHEN {total} <> 0 THEN CAST({v} AS DOUBLE) / CAST({total} AS DOUBLE) * 100 "
            f"END)")


def mean_sql(c: str) -> str:
    return f"(CAST(SUM({c}) AS DOUBLE) / NULLIF(COUNT({c}), 0))"
