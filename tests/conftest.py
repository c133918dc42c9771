"""Shared fixtures: one local Spark session, the test-data folder and a builder
for small hand-made tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from innsight.session import build_session
from innsight.sources.schema import SCHEMAS, TABLES
from innsight.sources.tables import Snapshot


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="innsight-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="innsight-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s declared schema from dicts; missing fields are NULL."""
    schema = SCHEMAS[name]
    fields = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)


def snapshot(spark, **tables: list[dict]) -> Snapshot:
    """A snapshot of small tables; tables not given are empty."""
    return Snapshot({name: table(spark, name, tables.get(name, [])) for name in TABLES})
