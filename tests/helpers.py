"""Comparison helpers shared by the tests."""

import math
from decimal import Decimal

import duckdb

TABLES = ["revenue", "guid", "prices", "partners", "test_values", "partner_workbooks",
          "call_exports", "partner_names", "call_history", "call_times"]


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows) -> list:
    """Rows as an order-insensitive, comparable list."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list, list[str]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns
