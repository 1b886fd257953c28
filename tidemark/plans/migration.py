"""Tables without ids become keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_join
from tidemark.operators.ids import numbered
from tidemark.session import run_output_dir
from tidemark.sources.tables import gbp_quotes

RATE_FIELDS = ["ts", "from_currency", "to_currency", "rate"]
TRANSACTION_FIELDS = ["ts", "user_id", "currency", "amount"]


def check_keys(rates: DataFrame, transactions: DataFrame) -> None:
    """Raise ``ValueError`` if an id occurs twice or an ``er_id`` is no rate's."""
    for name, table in (("rates", rates), ("transactions", transactions)):
        rows, ids = table.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
        if rows != ids:
            raise ValueError(f"{rows - ids} {name} lack an id of their own")
    known = rates.select(F.col("id").alias("er_id"))
    lost = transactions.where("er_id is not null").select("er_id").distinct().join(known, "er_id", "left_anti").count()
    if lost:
        raise ValueError(f"{lost} rate ids of transactions name no rate")


def migrate_to_keyed_tables(spark: SparkSession, rates: DataFrame, transactions: DataFrame) -> DataFrame:
    """Give the rows of two tables without ids the ids 1, 2, 3, ... and every
    transaction the id of the GBP quote in force; return the new transactions.

    Rows are numbered by time and then by their other columns, NULLs last.
    Both keyed tables are written below ``migrated`` in the work folder and
    checked there: ids are unique, and each ``er_id`` names a rate."""
    folder = run_output_dir(spark, "migrated")
    numbered(rates.select(*RATE_FIELDS), [F.asc_nulls_last(c) for c in RATE_FIELDS]).write.parquet(f"{folder}/exchange_rates")
    keyed_rates = spark.read.parquet(f"{folder}/exchange_rates")
    facts = numbered(transactions.select(*TRANSACTION_FIELDS), [F.asc_nulls_last(c) for c in TRANSACTION_FIELDS])
    stamped = asof_join(facts, gbp_quotes(keyed_rates), ["currency"], ["from_currency"], {"er_id": "id"})
    stamped.select("id", "er_id", *TRANSACTION_FIELDS).write.parquet(f"{folder}/transactions")
    keyed = spark.read.parquet(f"{folder}/transactions")
    check_keys(keyed_rates, keyed)
    return keyed


# The same in DuckDB's SQL, from the tables that still have their old ids.
MIGRATED_TRANSACTIONS_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY ts NULLS LAST, from_currency NULLS LAST, to_currency NULLS LAST, rate NULLS LAST) AS id,
                  ts, from_currency, to_currency, rate FROM exchange_rates),
g AS (SELECT * FROM r WHERE to_currency = 'GBP' AND from_currency IS NOT NULL AND ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY from_currency, ts ORDER BY id DESC) = 1),
t AS (SELECT row_number() OVER (ORDER BY ts NULLS LAST, user_id NULLS LAST, currency NULLS LAST, amount NULLS LAST) AS id,
             ts, user_id, currency, amount FROM transactions)
SELECT t.id, g.id AS er_id, t.ts, t.user_id, t.currency, t.amount
FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
"""
