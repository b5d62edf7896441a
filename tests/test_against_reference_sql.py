"""Every job that has a reference statement returns the same rows as DuckDB on it."""

import pytest

from ledgerflow import jobs
from ledgerflow.plans import (
    audits,
    baskets,
    clean_sales,
    metrics,
    names,
    price_tiers,
    reports,
    returned_goods,
    strict_load,
    typed,
)

from conftest import data_root
from helpers import bag, duckdb_rows

CASES = sorted(
    (name[: -len("_SQL")].lower(), getattr(module, name))
    for module in (reports, metrics, typed, audits, clean_sales, baskets, names, price_tiers,
                   strict_load, returned_goods)
    for name in dir(module) if name.endswith("_SQL") and not name.startswith("_"))


def job_for(name: str):
    return getattr(jobs, name)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    df = job_for(name)(spark, sf001)
    expected, columns = duckdb_rows(sf001, sql)
    assert df.columns == columns
    got = df.collect()
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, name, sql):
    odd = f"{data_root()}/odd"
    df = job_for(name)(spark, odd)
    expected, _ = duckdb_rows(odd, sql)
    assert bag(df.collect()) == bag(expected)
