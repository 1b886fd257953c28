"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from tidemark.session import build_session

FEEDS = ("exchange_rates", "transactions", "record_lines", "json_uploads")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tidemark-test-work-"),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-")


def duck(source_dir: str):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(source_dir: str, sql: str) -> Counter:
    con = duck(source_dir)
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(got: Counter, want: Counter):
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")


def write_feed(spark, folder: str, name: str, rows: list[tuple]):
    """Write ``rows`` as the Parquet feed ``name`` under ``folder`` with the
    feed's declared schema."""
    from tidemark.sources.tables import SCHEMAS

    df = spark.createDataFrame(rows, SCHEMAS[name])
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))


def feeds_dir(spark, rates=(), transactions=(), record_lines=(), json_uploads=()) -> str:
    """A fresh folder holding the four feeds built from the given rows."""
    folder = tempfile.mkdtemp(prefix="tidemark-feeds-")
    write_feed(spark, folder, "exchange_rates", list(rates))
    write_feed(spark, folder, "transactions", list(transactions))
    write_feed(spark, folder, "record_lines", list(record_lines))
    write_feed(spark, folder, "json_uploads", list(json_uploads))
    return folder
