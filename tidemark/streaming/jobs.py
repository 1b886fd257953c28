"""Stream forms of the loads, rate tables, spend totals, stamping and
nesting.  Each job runs its stream to the end of the available input and
returns the table it keeps current.

State lives in snapshot tables (:mod:`tidemark.operators.snapshots`), not in
the streaming state store: the handlers need per-id versions, as-of joins
and upserts, which ``foreachBatch`` expresses with ordinary DataFrame
operations.  Tables of facts and quote versions only grow: a micro-batch adds
its rows, and readers take the newest version of each id, so no batch rewrites
what earlier ones stored.  When a handler updates two tables it commits the derived table
first, so after a failure the replayed micro-batch finds the base table
unchanged and recomputes exactly what was lost.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, rate_or_one
from tidemark.operators.asof import latest_per_key
from tidemark.operators.snapshots import SnapshotTable
from tidemark.plans.loads import (
    LOADER, already_applied, apply_rate_batch, newer_than_stored, rate_tables, rows_of_feed)
from tidemark.plans.nesting import nest_line_frame, nest_upload_frame
from tidemark.plans.spend import ARRIVAL_STAMPS_SQL, asof_rates, stamp_on_arrival
from tidemark.session import checkpointed
from tidemark.sources.json_records import line_records
from tidemark.sources.tables import (
    RATES_SCHEMA, RECORD_LINES_SCHEMA, TRANSACTIONS_SCHEMA, feed_segments, latest_version, read_rates,
    reduced_rates)
from tidemark.streaming.feeds import feed_stream, run_available, stream_checkpoint


def _stored_versions(table: SnapshotTable, batch: DataFrame) -> DataFrame:
    """The newest stored version of each id that ``batch`` holds."""
    return latest_version(table.current().join(batch.select("id").distinct(), "id", "left_semi"))


def _table(spark: SparkSession, source_dir: str, name: str, schema: str) -> SnapshotTable:
    return SnapshotTable.for_source(spark, source_dir, name, schema)


# ---------------------------------------------------------------- rates

def load_exchange_rates_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the typed rates table current from the rate feed read as a
    stream, upserting by id; over-length codes go to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_rate_batch(spark, source_dir, batch, batch_id)

    run_available(feed_stream(spark, source_dir, "exchange_rates"), handle,
                  stream_checkpoint(rate_tables(spark, source_dir)[0], "load_exchange_rates_stream"))
    feed = spark.read.schema(RATES_SCHEMA).parquet(f"{source_dir}/exchange_rates.parquet")
    return rows_of_feed(rate_tables(spark, source_dir)[0].current(LOADER), feed)


PAIR_SCHEMA = ("from_currency STRING, to_currency STRING, id BIGINT, ts TIMESTAMP_NTZ, "
               "rate DECIMAL(18,8)")


def latest_rates_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the newest quote per currency pair while the rate feed is
    read as a stream.

    State: the latest version of every quote id, and the pair table.  Each
    micro-batch recomputes only the pairs it touches: those of its new
    versions and those the replaced versions belonged to, so a correction
    that moves a quote, or a late quote older than the current one, is
    handled exactly.
    """
    versions_t = _table(spark, source_dir, "rate_versions", RATES_SCHEMA)
    pairs_t = _table(spark, source_dir, "latest_quote_per_pair", PAIR_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replaced = checkpointed(_stored_versions(versions_t, batch))
        newer = checkpointed(newer_than_stored(latest_version(batch), [replaced]))
        if newer.isEmpty():
            return
        merged = latest_version(versions_t.current().unionByName(newer))
        if not already_applied(pairs_t, batch_id):
            touched = (newer.select("from_currency", "to_currency")
                       .unionByName(replaced.select("from_currency", "to_currency"))
                       .where(F.col("from_currency").isNotNull() & F.col("to_currency").isNotNull())
                       .distinct())
            fresh = latest_per_key(merged.join(touched, ["from_currency", "to_currency"], "left_semi"),
                                   ["from_currency", "to_currency"],
                                   [F.col("ts").isNotNull(), "ts", "id"], ["id", "ts", "rate"])
            pairs = pairs_t.current()
            pairs_t.commit(pairs.join(touched, ["from_currency", "to_currency"], "left_anti")
                           .unionByName(fresh), batch_id)
        if not already_applied(versions_t, batch_id):
            versions_t.append(newer, batch_id)

    run_available(feed_stream(spark, source_dir, "exchange_rates"), handle,
                  stream_checkpoint(versions_t, "latest_rates_stream"))
    return pairs_t.current()


# ---------------------------------------------------------------- transactions

FACT_STATE_SCHEMA = ("id BIGINT, loaded_at TIMESTAMP_NTZ, user_id BIGINT, "
                     "gbp DECIMAL(37,12)")
TOTALS_SCHEMA = "user_id BIGINT, total DECIMAL(38,12), valued BIGINT, facts BIGINT"


def spend_asof_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running spend per user in GBP while transactions are read as a
    stream, each converted at the GBP rate in force (rates read whole).

    Per micro-batch the new versions are converted, the contributions of the
    versions they replace are subtracted and the per-user deltas are merged
    into the totals, so a correction never counts twice.
    """
    facts_t = _table(spark, source_dir, "spend_asof_stream_facts", FACT_STATE_SCHEMA)
    totals_t = _table(spark, source_dir, "spend_asof_stream_totals", TOTALS_SCHEMA)
    rates = reduced_rates(spark, source_dir)
    bounds = feed_segments(spark, source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = checkpointed(_stored_versions(facts_t, batch))
        newer = newer_than_stored(latest_version(batch), [stored])
        valued = (asof_rates(newer, rates, bounds=bounds)
                  .select("id", "loaded_at", "user_id",
                          exact_gbp("amount", rate_or_one("rate")).alias("gbp"))
                  .checkpoint(eager=True))
        if valued.isEmpty():
            return
        ids = valued.select(F.col("id").alias("_id"))
        old = stored.join(ids, stored["id"] == ids["_id"], "left_semi")
        if not already_applied(totals_t, batch_id):
            terms = (valued.select("user_id", F.col("gbp").alias("d"),
                                   F.col("gbp").isNotNull().cast("bigint").alias("dv"),
                                   F.lit(1).cast("bigint").alias("df"))
                     .unionByName(old.select("user_id", (-F.col("gbp")).alias("d"),
                                             (-F.col("gbp").isNotNull().cast("bigint")).alias("dv"),
                                             F.lit(-1).cast("bigint").alias("df"))))
            delta = terms.groupBy("user_id").agg(F.sum("d").alias("d"), F.sum("dv").alias("dv"),
                                                 F.sum("df").alias("df"))
            cur = totals_t.current()
            joined = cur.join(delta, cur["user_id"].eqNullSafe(delta["user_id"]), "full")
            totals_t.commit(joined.select(
                F.coalesce(cur["user_id"], delta["user_id"]).alias("user_id"),
                # Both terms fit decimal(37,12), so their sum is exact in decimal(38,12).
                (F.coalesce(cur["total"], F.lit(0)).cast("decimal(37,12)")
                 + F.coalesce(delta["d"], F.lit(0)).cast("decimal(37,12)")).alias("total"),
                (F.coalesce(cur["valued"], F.lit(0)) + F.coalesce(delta["dv"], F.lit(0))).alias("valued"),
                (F.coalesce(cur["facts"], F.lit(0)) + F.coalesce(delta["df"], F.lit(0))).alias("facts")),
                batch_id)
        if not already_applied(facts_t, batch_id):
            facts_t.append(valued, batch_id)

    run_available(feed_stream(spark, source_dir, "transactions"), handle,
                  stream_checkpoint(facts_t, "spend_asof_stream"))
    totals = totals_t.current().where(F.col("facts") > 0)
    return totals.select("user_id", F.when(F.col("valued") > 0, F.col("total"))
                         .cast("decimal(38,12)").alias("total_spent_gbp"))


def stamp_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stamp transactions read as a stream with the id of the GBP quote in
    force among quotes loaded no later than each fact, writing stamped facts
    to a table keyed by id.  Stamps depend only on load times, so quotes that
    arrive later never change a written stamp."""
    table = _table(spark, source_dir, "stamped_transactions", TRANSACTIONS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if already_applied(table, batch_id):
            return
        table.append(stamp_on_arrival(latest_version(batch), read_rates(spark, source_dir),
                                      bounds=feed_segments(spark, source_dir)), batch_id)

    run_available(feed_stream(spark, source_dir, "transactions"), handle,
                  stream_checkpoint(table, "stamp_stream"))
    return latest_version(table.current())


# ---------------------------------------------------------------- nesting

UPLOAD_RESULT_SCHEMA = "upload_id BIGINT, status STRING, tree STRING"
LINE_RESULT_SCHEMA = "file_id BIGINT, status STRING, top_key STRING, subtree STRING"


def nest_uploads_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer nesting requests as they arrive: each upload is validated and
    nested once and its answer appended to the results table."""
    results = _table(spark, source_dir, "nest_uploads_results", UPLOAD_RESULT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if already_applied(results, batch_id):
            return
        done = results.current()
        new = batch.join(done.select("upload_id"), "upload_id", "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            return
        results.append(nest_upload_frame(spark, new), batch_id)

    run_available(feed_stream(spark, source_dir, "json_uploads"), handle,
                  stream_checkpoint(results, "nest_uploads_stream"))
    return results.current()


def nest_record_lines_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nest landed files by currency, country and city.  Lines are kept as
    they arrive; once all input at hand is read, every file with new lines is
    answered from all its lines.  Lines that come in a later run replace the
    answer of their file."""
    landed = _table(spark, source_dir, "record_lines_landed", f"{RECORD_LINES_SCHEMA}, batch BIGINT")
    results = _table(spark, source_dir, "nest_record_lines_results", LINE_RESULT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not already_applied(landed, batch_id):
            landed.append(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    run_available(feed_stream(spark, source_dir, "record_lines"), handle,
                  stream_checkpoint(results, "nest_record_lines_stream"))
    lines, answered = landed.current(), results.last_batch()
    files = lines.where(F.col("batch") > (-1 if answered is None else answered)).select("file_id").distinct()
    if not files.isEmpty():
        own = lines.join(files, "file_id", "left_semi").drop("batch").dropDuplicates(["line_id"])
        others = results.current().join(files, "file_id", "left_anti")
        results.commit(others.unionByName(nest_line_frame(line_records(own))), landed.last_batch())
    return results.current()


# ---------------------------------------------------------------- result SQL
# What each stream leaves once its whole input is read, in DuckDB SQL.

STAMP_STREAM_SQL = ARRIVAL_STAMPS_SQL + """
SELECT id, stamp AS er_id, ts, user_id, currency, amount, loaded_at FROM s
"""
