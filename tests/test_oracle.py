"""Every query with SQL beside it returns exactly the rows DuckDB computes.

Run on the ``odd`` snapshot (nulls, repeated rows, repeated keys) and on
``sf0.01``.
"""

from __future__ import annotations

import pytest

from clicksift.plans import queries
from clicksift.plans.oracle import oracle_queries

from compare import AS_OF, diff, duck, duck_rows, run_query, spark_rows

SQL = oracle_queries(AS_OF)


@pytest.mark.parametrize("snapshot", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, tables_root, snapshot, name):
    folder = f"{tables_root}/{snapshot}"
    df = run_query(getattr(queries, name), spark, folder)
    cols, rows = duck(folder, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got, want = spark_rows(df), duck_rows(rows)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (len(got), len(want), only_spark, only_sql)
