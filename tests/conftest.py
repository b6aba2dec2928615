"""Shared fixtures: one local Spark session, the test table sets, and small table builders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from folio.schemas import TABLES

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 6, 1, tzinfo=UTC)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from folio.session import RUNTIME_CONF

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]").appName("folio-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
    )
    for k, v in RUNTIME_CONF.items():
        builder = builder.config(k, v)
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_tables(spark, location: str, rows: dict[str, list[tuple]]) -> str:
    """Write small tables (rows given as tuples in schema order) as a table set."""
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).coalesce(1).write.parquet(
            f"{location}/{name}.parquet"
        )
    return location


def duck_views(location: str, names=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in names or TABLES:
        p = f"{location}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return v.astimezone(UTC).isoformat()
    if isinstance(v, (list, tuple)):
        return "|".join(str(norm(x)) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples (an order-insensitive multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)
