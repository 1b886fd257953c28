"""Spend that changed after its day was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, rate_or_one
from tidemark.plans.spend import asof_rates, stamp_on_arrival
from tidemark.session import checkpointed
from tidemark.sources.tables import (
    REDUCED_FEEDS_SQL, feed_segments, gbp_quotes, latest_version, read_rates, read_transactions, reduced_rates)


def _versions(feed: DataFrame) -> DataFrame:
    """All versions of each id, with ``replaced_at``, when the next one came."""
    versions = latest_version(feed.withColumn("_version", F.struct("id", "loaded_at")), "_version").drop("_version")
    return versions.withColumn("replaced_at", F.lead("loaded_at").over(Window.partitionBy("id").orderBy("loaded_at")))


def _known_at(close: Column) -> Column:
    """Whether a version is the newest of its id that came before ``close``."""
    return (F.col("loaded_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))


def restated_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and days whose spend in GBP is no longer what was known when the
    day closed, at the next midnight: ``(user_id, day, reported_gbp,
    current_gbp, late_gbp)``.

    ``reported_gbp`` uses the transactions and rates that had arrived by the
    close, ``current_gbp`` all of them; ``late_gbp`` is the part of it from
    transactions of which nothing had arrived.  A correction of a quote changes
    its rate, not its time or currencies."""
    bounds = feed_segments(spark, source_dir)
    close = F.date_add(F.to_date("ts"), 1).cast("timestamp_ntz")
    value = exact_gbp("amount", rate_or_one("rate"))
    rates = read_rates(spark, source_dir)

    # The newest version of each transaction and those known when their day closed.
    # Both as-of joins read them more than once, so they are kept.
    facts = _versions(read_transactions(spark, source_dir)).withColumns(
        {"first_loaded": F.min("loaded_at").over(Window.partitionBy("id")), "newest": F.col("replaced_at").isNull(), "reported": _known_at(close)})
    facts = checkpointed(facts.where("ts is not null and amount is not null and (newest or reported)").select(
        "user_id", "ts", "currency", "amount", "newest", "reported", (F.col("first_loaded") >= close).alias("is_late")))

    now = asof_rates(facts.where("newest").drop("newest", "reported"), reduced_rates(spark, source_dir), bounds=bounds).select(
        "user_id", F.to_date("ts").alias("day"), F.lit(0).cast("decimal(37,12)").alias("reported"), value.alias("current"),
        F.when(F.col("is_late"), value).alias("late"))

    # What could be seen just before the close.
    then = stamp_on_arrival(facts.where("reported").select(
        "user_id", "ts", "currency", "amount", (close - F.expr("interval 1 microsecond")).alias("loaded_at")), rates, bounds=bounds)
    quotes = _versions(gbp_quotes(rates)).select(F.col("id").alias("_rate_id"), "rate", "loaded_at", "replaced_at")
    key = F.coalesce("er_id", -1 - F.pmod(F.xxhash64("user_id", "ts", "amount"), F.lit(1 << 20)))
    then = then.drop("loaded_at").withColumns({"_key": key, "_close": close})
    then = then.join(quotes, (F.col("_key") == F.col("_rate_id")) & F.col("er_id").isNotNull() & _known_at(F.col("_close")), "left").select(
        "user_id", F.to_date("ts").alias("day"), value.alias("reported"), F.lit(0).cast("decimal(37,12)").alias("current"),
        F.lit(None).cast("decimal(37,12)").alias("late"))

    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,12)").alias(f"{c}_gbp") for c in ("reported", "current", "late")]
    return now.unionByName(then).groupBy("user_id", "day").agg(*sums).where("reported_gbp <> current_gbp")


RESTATED_DAILY_SPEND_SQL = """
WITH days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM transactions WHERE ts IS NOT NULL),
tv AS (SELECT d.day, t.* FROM days d JOIN transactions t ON t.loaded_at < d.day + 1
       QUALIFY row_number() OVER (PARTITION BY d.day, t.id ORDER BY t.loaded_at DESC, t.er_id DESC NULLS LAST, t.ts DESC NULLS LAST,
                                  t.user_id DESC NULLS LAST, t.currency DESC NULLS LAST, t.amount DESC NULLS LAST) = 1),
rv AS (SELECT d.day, r.* FROM days d JOIN exchange_rates r ON r.loaded_at < d.day + 1
       QUALIFY row_number() OVER (PARTITION BY d.day, r.id ORDER BY r.loaded_at DESC, r.ts DESC NULLS LAST,
                                  r.from_currency DESC NULLS LAST, r.to_currency DESC NULLS LAST, r.rate DESC NULLS LAST) = 1),
rg AS (SELECT * FROM rv WHERE to_currency = 'GBP' AND ts IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY day, from_currency, ts ORDER BY id DESC) = 1),
reported AS (SELECT tv.user_id, tv.day, SUM(CAST(tv.amount AS DECIMAL(28,4)) * COALESCE(rg.rate, 1)) AS gbp
             FROM tv ASOF LEFT JOIN rg ON tv.day = rg.day AND tv.currency = rg.from_currency AND tv.ts >= rg.ts
             WHERE CAST(tv.ts AS DATE) = tv.day GROUP BY ALL),
""" + REDUCED_FEEDS_SQL.strip().removeprefix("WITH") + """,
f AS (SELECT id, min(loaded_at) AS first_loaded FROM transactions GROUP BY id),
v AS (SELECT t.user_id, CAST(t.ts AS DATE) AS day, CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1) AS gbp,
             f.first_loaded >= CAST(t.ts AS DATE) + 1 AS late
      FROM (SELECT * FROM t WHERE ts IS NOT NULL) AS t JOIN f USING (id)
      ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts),
now AS (SELECT user_id, day, SUM(gbp) AS gbp, SUM(gbp) FILTER (late) AS late FROM v GROUP BY ALL)
SELECT coalesce(n.user_id, p.user_id), coalesce(n.day, p.day), coalesce(p.gbp, 0), coalesce(n.gbp, 0), coalesce(n.late, 0)
FROM now AS n FULL JOIN reported AS p ON n.user_id IS NOT DISTINCT FROM p.user_id AND n.day = p.day
WHERE coalesce(p.gbp, 0) <> coalesce(n.gbp, 0)
"""
