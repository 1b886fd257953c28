"""Typed readers for the feeds the jobs consume.

Each feed is read with its declared schema, never with inference, so a file
that drifts from its declared schema fails loudly instead of changing column types.
Timestamps are wall-clock values (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.segments import segment_boundaries

# Declared schemas of the four feeds.
RATES_SCHEMA = (
    "id BIGINT, ts TIMESTAMP_NTZ, from_currency STRING, to_currency STRING, "
    "rate DECIMAL(18,8), loaded_at TIMESTAMP_NTZ"
)
TRANSACTIONS_SCHEMA = (
    "id BIGINT, er_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, currency STRING, "
    "amount DECIMAL(18,4), loaded_at TIMESTAMP_NTZ"
)
RECORD_LINES_SCHEMA = (
    "line_id BIGINT, file_id BIGINT, line_no INT, path STRING, line STRING, "
    "received_at TIMESTAMP_NTZ"
)
JSON_UPLOADS_SCHEMA = (
    "upload_id BIGINT, file_name STRING, levels ARRAY<STRING>, "
    "uploaded_at TIMESTAMP_NTZ, body STRING"
)

SCHEMAS = {
    "exchange_rates": RATES_SCHEMA,
    "transactions": TRANSACTIONS_SCHEMA,
    "record_lines": RECORD_LINES_SCHEMA,
    "json_uploads": JSON_UPLOADS_SCHEMA,
}

RATE_COLUMNS = ["id", "ts", "from_currency", "to_currency", "rate", "loaded_at"]
TRANSACTION_COLUMNS = ["id", "er_id", "ts", "user_id", "currency", "amount", "loaded_at"]


def table_path(source_dir: str, name: str) -> str:
    """Location of one feed inside a folder of Parquet files."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "exchange_rates")


def read_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "transactions")


def latest_version(df: DataFrame, key: str = "id", version: str = "loaded_at") -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``version``.

    Feeds replay rows and deliver corrections under the same id.  This is a
    single aggregate of ``max(struct(version, ...))``, so copies collapse in
    the map-side partial aggregate and an id that is repeated on a large share
    of the rows never lands in one task whole.  Rows tied on ``version`` are
    broken by the remaining columns, which keeps the choice repeatable.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others]))
    return (
        df.groupBy(key)
        .agg(packed.alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c != key])
        .select(*df.columns)
    )


def reduced_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate quotes, one row per id (latest ``loaded_at``)."""
    return latest_version(read_rates(spark, source_dir))


def reduced_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, one row per id (latest ``loaded_at``)."""
    return latest_version(read_transactions(spark, source_dir))


def gbp_quotes(rates: DataFrame, target: str = "GBP") -> DataFrame:
    """Quotes into the target currency; codes compare exactly as stored."""
    return rates.where(F.col("to_currency") == F.lit(target))


def is_target(col: Column, target: str = "GBP") -> Column:
    """True only when ``col`` equals the target code exactly (NULL gives False)."""
    return F.coalesce(col == F.lit(target), F.lit(False))


# SQL (DuckDB dialect) stating the reduction above: the latest version
# of every id, ties on loaded_at broken by the remaining columns as
# :func:`latest_version` breaks them.  Query SQL elsewhere starts with it.
REDUCED_FEEDS_SQL = """
WITH t AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, er_id DESC NULLS LAST, ts DESC NULLS LAST,
    user_id DESC NULLS LAST, currency DESC NULLS LAST, amount DESC NULLS LAST) = 1),
r AS (
  SELECT * FROM exchange_rates
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, ts DESC NULLS LAST, from_currency DESC NULLS LAST,
    to_currency DESC NULLS LAST, rate DESC NULLS LAST) = 1),
g AS (
  SELECT * FROM r
  WHERE to_currency = 'GBP' AND from_currency IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY from_currency, ts ORDER BY id DESC) = 1),
l AS (
  SELECT * FROM r
  WHERE to_currency = 'GBP' AND from_currency IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY from_currency ORDER BY ts DESC NULLS LAST, id DESC) = 1)
"""


def feed_size(spark: SparkSession, source_dir: str,
              names: tuple[str, ...] = ("transactions", "exchange_rates")) -> int:
    """Total rows of the named feeds, an upper bound on any derived table of
    facts and quotes.  Parquet answers a bare count from file footers."""
    return sum(read_table(spark, source_dir, n).count() for n in names)


def feed_segments(spark: SparkSession, source_dir: str) -> list[int]:
    """Boundaries of the time segments for as-of joins of transactions with
    quotes.  They come from the feeds as stored, of which only ``ts`` is read:
    the rows of a join are some of these, so its segments are no larger."""
    feeds = [read_table(spark, source_dir, n).select("ts") for n in ("transactions", "exchange_rates")]
    return segment_boundaries(feeds, "ts", size_hint=feed_size(spark, source_dir))
