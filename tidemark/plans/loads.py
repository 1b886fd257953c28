"""Typed loads of the two feeds into keyed tables.

A load reads the feed with its declared schema, keeps the latest version of
each id, enforces the ``varchar(3)`` code width (values longer than three
characters are accepted only when the excess is spaces, which are cut) and
upserts by id into a snapshot table.  Rows whose codes do not fit go to a
quarantine table instead.  Transactions are stamped on the way in with the
GBP quote in force among quotes already loaded, as an insert trigger would.

The same functions apply one micro-batch at a time in
:mod:`tidemark.streaming`; a batch is judged against what is already stored,
so a replayed or older version never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import varchar_cut, varchar_fits
from tidemark.operators.asof import asof_join
from tidemark.operators.snapshots import SnapshotTable, upsert
from tidemark.plans.spend import ARRIVAL_STAMPS_SQL, stamp_on_arrival
from tidemark.sources.tables import (
    REDUCED_FEEDS_SQL, RATES_SCHEMA, feed_segments, TRANSACTIONS_SCHEMA, latest_version, read_rates,
    read_transactions)


# Writer name of the load snapshots, so a load can report what it wrote.
LOADER = "load"


def rate_tables(spark: SparkSession, source_dir: str) -> tuple[SnapshotTable, SnapshotTable]:
    """The typed rates table and its quarantine."""
    return (SnapshotTable.for_source(spark, source_dir, "exchange_rates", RATES_SCHEMA),
            SnapshotTable.for_source(spark, source_dir, "exchange_rates_quarantine", RATES_SCHEMA))


def transaction_tables(spark: SparkSession, source_dir: str) -> tuple[SnapshotTable, SnapshotTable]:
    """The typed, stamped transactions table and its quarantine."""
    return (SnapshotTable.for_source(spark, source_dir, "transactions", TRANSACTIONS_SCHEMA),
            SnapshotTable.for_source(spark, source_dir, "transactions_quarantine", TRANSACTIONS_SCHEMA))


Tables = tuple[SnapshotTable, SnapshotTable]


def already_applied(table: SnapshotTable, batch: int) -> bool:
    """True when a stream micro-batch ``batch`` was committed before."""
    last = table.last_batch()
    return batch >= 0 and last is not None and last >= batch


def newer_than_stored(versions: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """Versions whose ``loaded_at`` is greater than every stored version of
    their id (table and quarantine alike)."""
    seen = None
    for s in stored:
        part = s.select(F.col("id").alias("_id"), F.col("loaded_at").alias("_seen"))
        seen = part if seen is None else seen.unionByName(part)
    seen = seen.groupBy("_id").agg(F.max("_seen").alias("_seen"))
    return (versions.join(seen, versions["id"] == seen["_id"], "left")
            .where(F.col("_seen").isNull() | (F.col("loaded_at") > F.col("_seen")))
            .drop("_id", "_seen"))


def _apply(table: SnapshotTable, quarantine: SnapshotTable, newer: DataFrame, fits,
           typed: DataFrame, batch: int) -> None:
    """Replace stored rows by their newer versions: fitting ones (already
    typed in ``typed``) go to the table, the others to quarantine."""
    newer_ids = newer.select(F.col("id").alias("_id")).distinct()
    current = table.current()
    kept = current.join(newer_ids, current["id"] == newer_ids["_id"], "left_anti")
    # The table comes first: after a stop between the two commits, the rejected
    # versions are still newer than all stored ones, so a retry brings them in.
    table.commit(kept.unionByName(typed.select(*current.columns)), batch, LOADER)
    bad = newer.where(~fits)
    if not bad.isEmpty():
        q_cur = quarantine.current()
        merged_q, _ = upsert(q_cur, bad.select(*q_cur.columns), "id", "loaded_at")
        quarantine.commit(merged_q, batch, LOADER)


def apply_rate_batch(spark: SparkSession, source_dir: str, feed_rows: DataFrame,
                     batch: int = -1, tables: Tables | None = None) -> None:
    """Apply rate feed rows (any mix of versions) to the typed rates table,
    or to another table and quarantine."""
    table, quarantine = tables or rate_tables(spark, source_dir)
    versions = latest_version(feed_rows)
    newer = newer_than_stored(versions, [table.current(), quarantine.current()]).checkpoint(eager=True)
    if newer.isEmpty():
        return
    fits = varchar_fits("from_currency") & varchar_fits("to_currency")
    typed = (newer.where(fits)
             .withColumn("from_currency", varchar_cut("from_currency"))
             .withColumn("to_currency", varchar_cut("to_currency")))
    _apply(table, quarantine, newer, fits, typed, batch)


def load_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the rate feed into the typed rates table keyed by id and return
    the table rows of the feed's ids.  Rerunning applies nothing new and
    returns the same rows."""
    feed = read_rates(spark, source_dir)
    apply_rate_batch(spark, source_dir, feed)
    return rows_of_feed(rate_tables(spark, source_dir)[0].current(LOADER), feed)


def rows_of_feed(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Table rows whose id occurs in ``feed``: what a load of that feed wrote,
    leaving out rows other jobs appended to the same table."""
    return table.join(feed.select("id").distinct(), "id", "left_semi")


def apply_transaction_batch(spark: SparkSession, source_dir: str, feed_rows: DataFrame,
                            rates: DataFrame, batch: int = -1, tables: Tables | None = None) -> None:
    """Apply transaction feed rows to the typed table (or another one), each
    new version stamped with the GBP quote in force among ``rates`` rows loaded
    no later than it.  A supplied ``er_id`` is replaced by the stamp."""
    table, quarantine = tables or transaction_tables(spark, source_dir)
    versions = latest_version(feed_rows)
    newer = newer_than_stored(versions, [table.current(), quarantine.current()]).checkpoint(eager=True)
    if newer.isEmpty():
        return
    fits = varchar_fits("currency")
    typed = stamp_on_arrival(newer.where(fits).withColumn("currency", varchar_cut("currency")), rates,
                             bounds=feed_segments(spark, source_dir))
    _apply(table, quarantine, newer, fits, typed, batch)


def load_transactions_stamped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the transaction feed into the typed table, stamped on arrival, and
    return the table.  Only versions newer than what is stored are applied,
    so a replay or a resumed run adds no row and changes no stamp."""
    feed = read_transactions(spark, source_dir)
    apply_transaction_batch(spark, source_dir, feed, read_rates(spark, source_dir))
    return rows_of_feed(transaction_tables(spark, source_dir)[0].current(LOADER), feed)


# ---------------------------------------------------------------- result SQL
# DuckDB statements stating what a fresh load leaves in the typed tables.

LOAD_EXCHANGE_RATES_SQL = REDUCED_FEEDS_SQL + """
SELECT id, ts,
       CASE WHEN length(from_currency) > 3 THEN substr(from_currency, 1, 3) ELSE from_currency END AS from_currency,
       CASE WHEN length(to_currency) > 3 THEN substr(to_currency, 1, 3) ELSE to_currency END AS to_currency,
       rate, loaded_at
FROM r
WHERE NOT coalesce(length(from_currency) > 3 AND rtrim(substr(from_currency, 4), ' ') <> '', false)
  AND NOT coalesce(length(to_currency) > 3 AND rtrim(substr(to_currency, 4), ' ') <> '', false)
"""

STORED_TRANSACTIONS_SQL = REDUCED_FEEDS_SQL + """,
c AS (SELECT id, ts, user_id, amount, loaded_at,
             CASE WHEN length(currency) > 3 THEN substr(currency, 1, 3) ELSE currency END AS currency
      FROM t WHERE NOT coalesce(length(currency) > 3 AND rtrim(substr(currency, 4), ' ') <> '', false)),
cand AS (SELECT c.id AS tid, q.id AS qid, q.ts AS qts
         FROM c JOIN exchange_rates AS q
           ON q.to_currency = 'GBP' AND q.from_currency = c.currency
          AND q.ts <= c.ts AND q.loaded_at <= c.loaded_at),
best AS (SELECT tid, qid FROM cand QUALIFY row_number() OVER (PARTITION BY tid ORDER BY qts DESC, qid DESC) = 1)
"""

LOAD_TRANSACTIONS_STAMPED_SQL = STORED_TRANSACTIONS_SQL + """
SELECT c.id, best.qid AS er_id, c.ts, c.user_id, c.currency, c.amount, c.loaded_at
FROM c LEFT JOIN best ON c.id = best.tid
"""


def backfill_er_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restamp every transaction with the GBP quote in force using all quotes
    now known, update the stored ids of the typed table in place, and report
    ``id, old_er_id, new_er_id`` for the rows whose stamp changes.

    ``old_er_id`` is the arrival stamp (quotes loaded no later than the
    fact), ``new_er_id`` the plain as-of over every quote.  Only changed rows
    are rewritten with a new id; all other stored rows keep their values.
    """
    facts = latest_version(read_transactions(spark, source_dir))
    rates = read_rates(spark, source_dir)
    gbp = rates.where(F.col("to_currency") == "GBP")
    bounds = feed_segments(spark, source_dir)
    old = stamp_on_arrival(facts.select("id", "ts", "currency", "loaded_at"), rates, bounds=bounds)
    new = asof_join(old, gbp, ["currency"], ["from_currency"], {"new_er_id": "id"}, bounds=bounds)
    changed = (new.where(~F.col("er_id").eqNullSafe(F.col("new_er_id")))
               .select("id", F.col("er_id").alias("old_er_id"), "new_er_id")
               .checkpoint(eager=True))
    table, _ = transaction_tables(spark, source_dir)
    if not table.exists():
        apply_transaction_batch(spark, source_dir, read_transactions(spark, source_dir), rates)
    # Stored codes are cut to their column's width, so stored rows are stamped
    # by what they hold, not by what the feed said.
    stored = table.current()
    restamped = asof_join(stored, gbp, ["currency"], ["from_currency"], {"new_er_id": "id"},
                          bounds=bounds).checkpoint(eager=True)
    if not restamped.where(~F.col("er_id").eqNullSafe(F.col("new_er_id"))).isEmpty():
        table.commit(restamped.withColumn("er_id", F.col("new_er_id")).select(*stored.columns), writer="backfill")
    return changed

BACKFILL_ER_IDS_SQL = ARRIVAL_STAMPS_SQL + """,
raw_g AS (SELECT * FROM exchange_rates
          WHERE to_currency = 'GBP' AND from_currency IS NOT NULL AND ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY from_currency, ts ORDER BY id DESC) = 1),
n AS (SELECT s.id, s.stamp AS old_er_id, raw_g.id AS new_er_id
      FROM s ASOF LEFT JOIN raw_g ON s.currency = raw_g.from_currency AND s.ts >= raw_g.ts)
SELECT id, old_er_id, new_er_id FROM n WHERE old_er_id IS DISTINCT FROM new_er_id
"""
