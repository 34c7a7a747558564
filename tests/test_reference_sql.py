"""Each query with reference SQL returns exactly the rows the SQL states,
evaluated independently by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from talentscope.plans import queries as Q
from talentscope.plans.reference_sql import reference_sql
from talentscope.streaming import queries as S

from .compare import bag, diff

TABLES = ("applications", "application_changes", "industry_labels", "industry_groups", "stop_words")
SQL = reference_sql()


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    where = os.path.join(data_root, folder)
    df = getattr(S if name.startswith("stream_") else Q, name)(spark, where)
    cols, expected = duck(where, SQL[name])
    assert df.columns == cols
    got = df.collect()
    assert bag(got) == bag(expected), diff(got, expected)
