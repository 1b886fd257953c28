"""Quotes entered by hand, and what they change.

A new quote holds from its time until the next quote of its currency.  Only
transactions in such a span are priced again, and only users who have one are
reported; everyone else's spend is never computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, exact_sum, rate_or_one
from tidemark.operators.snapshots import SnapshotTable
from tidemark.plans.spend import TARGET, asof_rates
from tidemark.session import checkpointed, run_output_dir
from tidemark.sources.literals import literal_rows
from tidemark.sources.tables import RATES_SCHEMA, feed_segments, gbp_quotes, reduced_rates, reduced_transactions

ENTRY_SCHEMA = "ts TIMESTAMP_NTZ, from_currency VARCHAR(3), to_currency VARCHAR(3), rate DECIMAL(18,8)"


def append_quotes(table: SnapshotTable, quotes: Sequence[Sequence[str | None]]) -> DataFrame:
    """Append ``quotes`` (ts, from_currency, to_currency, rate, all as text) to a
    typed rates table, under ids above those it holds, in the order given.
    Returns the new rows.  If one literal does not fit, none is appended."""
    spark = table.spark
    highest = table.current().agg(F.max("id")).first()[0] or 0
    numbered = literal_rows(spark, [(str(highest + i), *q) for i, q in enumerate(quotes, 1)], f"id BIGINT, {ENTRY_SCHEMA}")
    entered = checkpointed(numbered.withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz")))
    table.append(entered, writer="entry")
    return entered


def quote_spans(entered: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(currency, valid_from, valid_to, new_rate)``: when each entered quote
    is in force among ``quotes``, which hold it too.  Of entries for one
    currency and time only the last counts."""
    own = F.broadcast(gbp_quotes(entered).where("from_currency is not null and ts is not null").withColumn(
        "_last", F.max("id").over(Window.partitionBy("from_currency", "ts"))).where("id = _last").select(
        F.col("from_currency").alias("currency"), F.col("ts").alias("valid_from"), F.col("rate").alias("new_rate")))
    later = gbp_quotes(quotes).select("from_currency", "ts")
    return own.join(later, (F.col("currency") == F.col("from_currency")) & (F.col("ts") > F.col("valid_from")), "left").groupBy(
        "currency", "valid_from", "new_rate").agg(F.min("ts").alias("valid_to"))


def enter_missing_quotes(spark: SparkSession, source_dir: str, quotes: Sequence[Sequence[str | None]]) -> DataFrame:
    """Enter ``quotes`` given as text and show whose spend in GBP changes:
    ``(user_id, spent_before, spent_after)``.

    The quotes join a copy of the rates in a table of this run, so what is
    tried out here changes no other report."""
    rates = reduced_rates(spark, source_dir)
    table = SnapshotTable(spark, run_output_dir(spark, "entered_rates"), RATES_SCHEMA)
    table.commit(rates)
    entered = append_quotes(table, quotes)
    facts = reduced_transactions(spark, source_dir).select("id", "user_id", "currency", "ts", "amount")
    # As many spans as quotes were passed in.
    spans = F.broadcast(quote_spans(entered, table.current()).withColumnRenamed("currency", "_currency"))
    inside = (F.col("currency") == F.col("_currency")) & (F.col("ts") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    bounds = feed_segments(spark, source_dir)
    changed = asof_rates(facts.where("amount is not null").join(spans, inside), rates, bounds=bounds)
    gain = exact_gbp("amount", rate_or_one("new_rate")) - exact_gbp("amount", rate_or_one("rate"))
    changes = checkpointed(changed.groupBy(F.col("user_id").alias("_user")).agg(F.sum(gain).alias("gain")).where("gain <> 0"))
    same_user = F.col("user_id").eqNullSafe(F.col("_user"))
    before = asof_rates(facts.join(changes, same_user, "left_semi"), rates, target=TARGET, bounds=bounds).groupBy("user_id").agg(
        exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("spent_before"))
    after = (F.col("spent_before").cast("decimal(37,12)") + F.col("gain").cast("decimal(37,12)")).cast("decimal(38,12)")
    return before.join(changes, same_user).select("user_id", "spent_before", after.alias("spent_after")).orderBy(
        F.asc_nulls_last("user_id"))


def entered_quotes_sql(values: str) -> str:
    """The result of :func:`enter_missing_quotes` in DuckDB's SQL, for quotes
    given as SQL ``(ts, from_currency, rate)`` rows, by pricing everything twice."""
    from tidemark.sources.tables import REDUCED_FEEDS_SQL

    return REDUCED_FEEDS_SQL + f""",
n AS (SELECT * FROM (VALUES {values}) AS v(ts, from_currency, rate)),
h AS (SELECT from_currency, ts, rate FROM g
      WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.from_currency = g.from_currency AND n.ts = g.ts)
      UNION ALL SELECT from_currency, ts, rate FROM n),
b AS (SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)) AS spent
      FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts GROUP BY t.user_id),
a AS (SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(h.rate, 1)) AS spent
      FROM t ASOF LEFT JOIN h ON t.currency = h.from_currency AND t.ts >= h.ts GROUP BY t.user_id)
SELECT b.user_id, b.spent AS spent_before, a.spent AS spent_after
FROM b JOIN a ON b.user_id IS NOT DISTINCT FROM a.user_id
WHERE b.spent IS DISTINCT FROM a.spent ORDER BY b.user_id NULLS LAST
"""
