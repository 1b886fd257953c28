"""Stand-in volume data: jittered rate quotes and transactions at a steady
rate, drawn by fixed rules (integer-arithmetic rates and amounts).

:func:`generate_rates` and :func:`generate_transactions` append a day of them to
the typed tables; :func:`real_scale_spend` fills tables of its own.

Values are drawn from ``xxhash64(seed, row, draw)`` rather than ``rand()``,
so a row's values depend only on its index and the seed, not on how Spark
partitions the work or on retries after a lost executor.  Every run draws a
new seed unless it is given one.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, exact_sum, ntz, rate_or_one
from tidemark.operators.asof import asof_join
from tidemark.plans.loads import (
    apply_rate_batch, apply_transaction_batch, rate_tables, transaction_tables)
from tidemark.plans.spend import asof_rates, rates_by_er_id
from tidemark.session import run_output_dir
from tidemark.sources.tables import feed_size, gbp_quotes, read_rates, read_transactions, reduced_rates

DAY_START = dt.datetime(2018, 4, 1, 0, 0, 0)
DAY_END = dt.datetime(2018, 4, 2, 0, 0, 0)
MINUTE, SECOND = dt.timedelta(minutes=1), dt.timedelta(seconds=1)
# Generated rows take ids from here on, where no feed's ids arrive later.
GENERATED_IDS = 1 << 62


def uniform(seed: int, row: Column, draw: int) -> Column:
    """Uniform double in [0, 1) from a hash of ``(seed, row, draw)``."""
    h = F.xxhash64(F.lit(seed), row, F.lit(draw))
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))


def next_generated_id(frames: list[DataFrame]) -> int:
    """The first id for generated rows that none of ``frames`` holds."""
    taken = [f.agg(F.max("id")).first()[0] for f in frames]
    return max([GENERATED_IDS, *(t + 1 for t in taken if t is not None)])


def _spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, every: dt.timedelta) -> tuple[DataFrame, Column]:
    """Rows ``i`` = 0, 1, 2, ... and their times: ``start`` and each ``every``
    after it up to ``end``, both included."""
    step = every // dt.timedelta(microseconds=1)
    at = (F.col("i") * step).cast("decimal(24,0)") / F.lit(1_000_000).cast("decimal(8,0)")
    return spark.range((end - start) // every + 1).select(F.col("id").alias("i")), at


def _later(start: dt.datetime, seconds: Column) -> Column:
    days = F.floor(seconds / 86400).cast("int")
    return (ntz(start) + F.make_dt_interval(days=days, secs=(seconds - days * 86400).cast("decimal(18,6)"))).cast("timestamp_ntz")


def draw_quotes(spark: SparkSession, start: dt.datetime, end: dt.datetime, every: dt.timedelta, seed: int) -> DataFrame:
    """EUR or USD quotes to GBP, one per ``every``, 0-59 whole seconds late, with
    rate 0 or 2: ``(i, ts, from_currency, to_currency, rate)``."""
    rows, at = _spine(spark, start, end, every)
    i = F.col("i")
    return rows.select(
        "i", _later(start, at + F.floor(uniform(seed, i, 1) * 60)).alias("ts"),
        F.when(uniform(seed, i, 2) * 2 < 1, F.lit("EUR")).otherwise(F.lit("USD")).alias("from_currency"),
        F.lit("GBP").alias("to_currency"),
        # (200 * round(random)) / 100 in integer arithmetic: 0 or 2.
        (F.rint(uniform(seed, i, 3)) * 2).cast("decimal(18,8)").alias("rate"))


def draw_transactions(spark: SparkSession, start: dt.datetime, end: dt.datetime, every: dt.timedelta, seed: int) -> DataFrame:
    """EUR or USD transactions of users 0-1000, one per ``every``, up to 5
    seconds late, with whole amounts 0-100: ``(i, ts, user_id, currency, amount)``."""
    rows, at = _spine(spark, start, end, every)
    i = F.col("i")
    return rows.select(
        "i", _later(start, at + F.floor(uniform(seed, i, 1) * 5_000_000).cast("decimal(18,6)") / 1_000_000).alias("ts"),
        F.rint(uniform(seed, i, 2) * 1000).cast("bigint").alias("user_id"),
        F.when(uniform(seed, i, 3) * 2 < 1, F.lit("EUR")).otherwise(F.lit("USD")).alias("currency"),
        # (random * 10000)::int / 100 in integer arithmetic: whole amounts 0-100.
        F.floor(F.rint(uniform(seed, i, 4) * 10000) / 100).cast("decimal(18,4)").alias("amount"))


def generate_rates(spark: SparkSession, source_dir: str, seed: int | None = None) -> DataFrame:
    """One EUR or USD quote to GBP per minute of 2018-04-01 (both midnights
    included), jittered by 0-59 whole seconds, rate 0 or 2.

    A candidate is dropped when its ts equals the ts of an existing quote;
    under ``NOT IN`` rules one existing NULL ts drops them all.  Kept quotes
    get ids above the greatest existing id and are appended to the typed
    rates table; the function returns them.
    """
    seed = random.randrange(2**31) if seed is None else seed
    feed = read_rates(spark, source_dir)
    table, _ = rate_tables(spark, source_dir)
    if not table.exists():
        apply_rate_batch(spark, source_dir, feed)
    existing = table.current()
    cand = draw_quotes(spark, DAY_START, DAY_END, MINUTE, seed)
    taken = feed.select("ts").unionByName(existing.select("ts"))
    if not taken.where(F.col("ts").isNull()).limit(1).isEmpty():
        return cand.limit(0).select(F.col("i").alias("id"), "ts", "from_currency", "to_currency", "rate")
    near = taken.where(F.col("ts").between(ntz(DAY_START),
                                           ntz(DAY_END + dt.timedelta(minutes=1))))
    kept = cand.join(near.distinct(), "ts", "left_anti")
    base = next_generated_id([feed, existing])
    out = kept.select((F.lit(base) + F.col("i")).alias("id"),
                      "ts", "from_currency", "to_currency", "rate").checkpoint(eager=True)
    loaded = out.withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz"))
    table.append(loaded, writer="generate")
    return out


def generate_transactions(spark: SparkSession, source_dir: str, seed: int | None = None) -> DataFrame:
    """One transaction per second of 2018-04-01 (86,401 rows), jittered by
    up to 5 seconds, user 0-1000, EUR or USD, whole amounts 0-100, with ids
    above the greatest existing id, stamped with the GBP quote in force and
    appended to the typed transactions table; the function returns them."""
    seed = random.randrange(2**31) if seed is None else seed
    feed = read_transactions(spark, source_dir)
    rates = read_rates(spark, source_dir)
    table, _ = transaction_tables(spark, source_dir)
    if not table.exists():
        apply_transaction_batch(spark, source_dir, feed, rates)
    existing = table.current()
    base = next_generated_id([feed, existing])
    rows = draw_transactions(spark, DAY_START, DAY_END, SECOND, seed).withColumn("id", F.lit(base) + F.col("i")).drop("i")
    stamped = asof_join(rows, gbp_quotes(rates), ["currency"], ["from_currency"], {"er_id": "id"},
                        size_hint=100_000 + feed_size(spark, source_dir, ("exchange_rates",)))
    out = stamped.select("id", "er_id", "ts", "user_id", "currency", "amount").checkpoint(eager=True)
    loaded = out.withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz"))
    table.append(loaded, writer="generate")
    return out


def real_scale_spend(spark: SparkSession, source_dir: str, start: dt.datetime = DAY_START,
                     end: dt.datetime = dt.datetime(2018, 5, 1), quote_every: dt.timedelta = MINUTE,
                     transaction_every: dt.timedelta = SECOND, seed: int | None = None) -> DataFrame:
    """A rehearsal at real scale: do stored stamps give every user's spend?

    Quotes and transactions for the period, both ends included, are generated
    into tables of this run.  The quotes join those of the rate feed, at times
    where it has none; the transactions are stamped with the GBP quote in force.
    Per user: ``transactions``, how many are ``stamped``, and the spend in GBP
    ``spent_by_stamp``, which follows the stored ids, and ``spent_by_time``,
    which looks the quotes up again by time.  Feeds and loaded tables stay as
    they are."""
    seed = random.randrange(2**31) if seed is None else seed
    folder = run_output_dir(spark, "generated")
    feed = reduced_rates(spark, source_dir).where("ts is not null").select("id", "ts", "from_currency", "to_currency", "rate")
    quotes = draw_quotes(spark, start, end, quote_every, seed).join(
        read_rates(spark, source_dir).where("ts is not null").select("ts").distinct(), "ts", "left_anti")
    base = next_generated_id([read_rates(spark, source_dir)])
    feed.unionByName(quotes.withColumn("id", F.lit(base) + F.col("i")).drop("i")).write.parquet(f"{folder}/exchange_rates")
    rates = spark.read.parquet(f"{folder}/exchange_rates")
    facts = draw_transactions(spark, start, end, transaction_every, seed).withColumnRenamed("i", "id")
    hint = (end - start) // transaction_every + rates.count()
    asof_join(facts, gbp_quotes(rates), ["currency"], ["from_currency"], {"er_id": "id"}, size_hint=hint).write.parquet(
        f"{folder}/transactions")
    stored = spark.read.parquet(f"{folder}/transactions")
    by_stamp = rates_by_er_id(stored, rates).withColumnsRenamed({"rate": "stamp_rate", "er_id": "stamp"})
    rated = asof_rates(by_stamp, rates, size_hint=hint)
    return (rated.groupBy("user_id")
            .agg(F.count("*").alias("transactions"), F.count("stamp").alias("stamped"),
                 exact_sum(exact_gbp("amount", rate_or_one("stamp_rate"))).alias("spent_by_stamp"),
                 exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("spent_by_time"))
            .orderBy("user_id"))
