"""Every query with reference SQL equals that SQL run in DuckDB, as a bag of rows,
on the sf0.01 tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from innsight.oracles import ORACLE_SQL
from innsight.plans import run
from innsight.testing import bag_difference, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(run, name)(spark, path)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(path, ORACLE_SQL[name])
    assert df.columns == cols
    extra, missing = bag_difference(rows, ref)
    assert not extra and not missing, (extra, missing)
