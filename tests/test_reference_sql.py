"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from cratedig.plans import catalog, collect, graph, reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duck_rows, duckdb_views, spark_rows

JOBS = {
    **{name: getattr(catalog, name) for name in dir(catalog) if name in reference_sql_names()},
    **{name: getattr(collect, name) for name in dir(collect) if name in reference_sql_names()},
    **{name: getattr(graph, name) for name in dir(graph) if name in reference_sql_names()},
}


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_root
    import os

    root = os.path.join(data_root(), folder)
    df = JOBS[name](spark, root)
    con = duckdb_views(root)
    assert_same_rows(spark_rows(df), duck_rows(con, reference_sql(name), df.columns))
