"""Every query with reference SQL equals DuckDB's result over the same Parquet tables."""

from __future__ import annotations

import collections
from pathlib import Path

import duckdb
import pytest

from ledgerlens import jobs
from ledgerlens.plans import reference_sql

TABLES = ("shop_orders", "user_actions", "courier_actions", "products", "vat_rates", "tariffs")
QUERIES = reference_sql.all_queries()


def _normalise(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = Path(data_root) / request.param
    if not path.exists():
        path = Path(data_root).parent / request.param
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, folder, duck, name):
    expected = duck.execute(QUERIES[name]).fetchall()
    columns = [d[0] for d in duck.description]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns
    got = [_normalise(r) for r in df.collect()]
    assert collections.Counter(got) == collections.Counter(_normalise(r) for r in expected)
