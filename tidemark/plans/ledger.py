"""Spend from stored tables: load and stamp once, report many times.

A load brings both feeds into typed tables of its own and stores with every
transaction the id of the GBP quote that was in force, as far as it was known
when the transaction came.  A report then reads these tables only: it follows
the stored ids and needs neither the feeds nor an as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.snapshots import SnapshotTable
from tidemark.plans.loads import STORED_TRANSACTIONS_SQL, Tables, apply_rate_batch, apply_transaction_batch
from tidemark.plans.spend import spend_by_er_id
from tidemark.sources.tables import RATES_SCHEMA, TRANSACTIONS_SCHEMA, read_rates, read_transactions


def ledger_tables(spark: SparkSession, source_dir: str) -> tuple[Tables, Tables]:
    """Rates and transactions of the ledger, each with its quarantine."""
    def pair(name: str, schema: str) -> Tables:
        return (SnapshotTable.for_source(spark, source_dir, f"ledger_{name}", schema),
                SnapshotTable.for_source(spark, source_dir, f"ledger_{name}_quarantine", schema))
    return pair("rates", RATES_SCHEMA), pair("transactions", TRANSACTIONS_SCHEMA)


def load_ledger(spark: SparkSession, source_dir: str) -> None:
    """Bring the ledger up to date with both feeds.  Versions that it holds
    already are neither written nor stamped again."""
    rates, transactions = ledger_tables(spark, source_dir)
    feed = read_rates(spark, source_dir)
    apply_rate_batch(spark, source_dir, feed, tables=rates)
    apply_transaction_batch(spark, source_dir, read_transactions(spark, source_dir), feed, tables=transactions)


def report_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend per user in GBP from the ledger as it stands; a transaction
    without a stored quote converts at 1."""
    (rates, _), (transactions, _) = ledger_tables(spark, source_dir)
    return spend_by_er_id(transactions.current(), rates.current())


def load_then_report_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`report_spend` after a load.  Later reports need no load."""
    load_ledger(spark, source_dir)
    return report_spend(spark, source_dir)


LOAD_THEN_REPORT_SPEND_SQL = STORED_TRANSACTIONS_SQL + """
SELECT c.user_id, SUM(CAST(c.amount AS DECIMAL(28,4)) * COALESCE(q.rate, 1)) AS total_spent_gbp
FROM c LEFT JOIN best ON c.id = best.tid
LEFT JOIN (SELECT id, rate FROM r
           WHERE NOT coalesce(length(from_currency) > 3 AND rtrim(substr(from_currency, 4), ' ') <> '', false)
             AND NOT coalesce(length(to_currency) > 3 AND rtrim(substr(to_currency, 4), ' ') <> '', false)) AS q
       ON q.id = best.qid
GROUP BY c.user_id ORDER BY c.user_id NULLS LAST
"""
