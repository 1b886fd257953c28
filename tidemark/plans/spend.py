"""Spend per user in GBP.

Every job reads the transaction and rate feeds with their declared types,
keeps the latest version of each id (replays and corrections collapse) and
converts amounts exactly: ``decimal(18,4) * decimal(18,8)`` is
``decimal(37,12)`` and sums to ``decimal(38,12)`` without rounding.

The default formulations are :func:`spend_asof` (rate in force at the
transaction time) and :func:`spend_latest` (newest rate).  The other jobs
keep the behaviour of alternative formulations people run for the same
question, including where those drop or double count facts, so their totals
can be reconciled (:func:`spend_variant_comparison`).

Aggregations are per user; the hot user is reduced map-side by the partial
aggregate, and the as-of lookups use the segmented scan of
:mod:`tidemark.operators.asof`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, exact_sum, rate_or_one
from tidemark.operators.asof import asof_join, asof_join_visible, latest_per_key
from tidemark.operators.small_sides import broadcast_if_small
from tidemark.session import checkpointed
from tidemark.sources.tables import (
    REDUCED_FEEDS_SQL, feed_segments, gbp_quotes, is_target, latest_version, read_rates, read_transactions,
    reduced_rates, reduced_transactions)

TARGET = "GBP"


def _total_per_user(terms: DataFrame, term: str = "gbp") -> DataFrame:
    return (terms.groupBy("user_id")
            .agg(exact_sum(term).alias("total_spent_gbp"))
            .orderBy(F.asc_nulls_last("user_id")))


def asof_rates(facts: DataFrame, rates: DataFrame, how: str = "left",
               target: str = TARGET, **kw) -> DataFrame:
    """Facts with ``er_id`` and ``rate`` of the quote into ``target`` in force
    at their ``ts``."""
    return asof_join(facts, gbp_quotes(rates, target), ["currency"], ["from_currency"],
                     {"er_id": "id", "rate": "rate"}, how=how, **kw)


def latest_rates(rates: DataFrame, target: str = TARGET) -> DataFrame:
    """Newest quote into ``target`` per source currency (NULL ts lowest, then
    greatest id): ``from_currency, er_id, rate``."""
    q = gbp_quotes(rates, target).where(F.col("from_currency").isNotNull())
    top = latest_per_key(q, ["from_currency"],
                         [F.col("ts").isNotNull(), "ts", "id"], ["id", "rate"])
    return top.select("from_currency", F.col("id").alias("er_id"), "rate")


# ---------------------------------------------------------------- as of

def spend_asof(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
               rates: DataFrame | None = None) -> DataFrame:
    """Total spend per user in GBP at the rate in force at each transaction's
    time; a transaction with no quote (or a NULL rate) converts at 1."""
    facts = facts or reduced_transactions(spark, source_dir)
    rated = asof_rates(facts, rates or reduced_rates(spark, source_dir),
                       bounds=feed_segments(spark, source_dir))
    return _total_per_user(rated.select("user_id", exact_gbp("amount", rate_or_one("rate")).alias("gbp")))


def asof_rate_per_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction with the GBP quote in force at its time (``er_id``,
    ``rate``, NULL when none) and its exact converted amount."""
    facts = reduced_transactions(spark, source_dir)
    rated = asof_rates(facts, reduced_rates(spark, source_dir),
                       bounds=feed_segments(spark, source_dir))
    return rated.select("id", "user_id", "currency", "amount", "er_id", "rate",
                        exact_gbp("amount", rate_or_one("rate")).alias("amount_gbp"))


def spend_asof_by_user_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend in GBP per user and transaction currency, at the rate in force."""
    facts = reduced_transactions(spark, source_dir)
    rated = asof_rates(facts, reduced_rates(spark, source_dir),
                       bounds=feed_segments(spark, source_dir))
    return (rated.groupBy("user_id", "currency")
            .agg(exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("total_spent_gbp")))


def spend_asof_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend in GBP per user, by calendar day of the transaction time."""
    facts = reduced_transactions(spark, source_dir)
    rated = asof_rates(facts, reduced_rates(spark, source_dir),
                       bounds=feed_segments(spark, source_dir))
    return (rated.withColumn("day", F.to_date("ts"))
            .groupBy("user_id", "day")
            .agg(exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("total_spent_gbp"))
            .orderBy(F.asc_nulls_last("user_id"), F.asc_nulls_last("day")))


def spend_asof_drop_unquoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per user at the rate in force, dropping foreign transactions that
    have no quote instead of counting them at rate 1 (GBP ones count at 1)."""
    facts = reduced_transactions(spark, source_dir)
    rated = asof_rates(facts, reduced_rates(spark, source_dir),
                       bounds=feed_segments(spark, source_dir))
    kept = rated.where(F.col("er_id").isNotNull() | is_target(F.col("currency")))
    return _total_per_user(kept.select("user_id", exact_gbp("amount", rate_or_one("rate")).alias("gbp")))


def spend_asof_distinct_on(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                           rates: DataFrame | None = None) -> DataFrame:
    """Spend per user keeping one fact per ``(ts, currency)``: the lowest
    user_id, then lowest amount (NULLs after values), then lowest id; the
    kept fact converts at the rate in force, 1 when none."""
    facts = facts or reduced_transactions(spark, source_dir)
    pick = F.min(F.struct(F.col("user_id").isNull(), F.col("user_id"),
                          F.col("amount").isNull(), F.col("amount"), F.col("id")))
    kept = (facts.groupBy("ts", "currency").agg(pick.alias("_k"))
            .select("ts", "currency", F.col("_k.user_id").alias("user_id"),
                    F.col("_k.amount").alias("amount")))
    rated = asof_rates(kept, rates or reduced_rates(spark, source_dir),
                       bounds=feed_segments(spark, source_dir))
    return _total_per_user(rated.select("user_id", exact_gbp("amount", rate_or_one("rate")).alias("gbp")))


def spend_asof_union(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                     rates: DataFrame | None = None) -> DataFrame:
    """Spend per user as quoted facts once per identical
    ``(user_id, currency, amount, ts)`` group, plus every GBP fact again.

    A group with a quote in force adds ``amount * rate`` (NULL if either is
    NULL); a group without one adds nothing; every fact with currency exactly
    GBP adds its amount.
    """
    facts = facts or reduced_transactions(spark, source_dir)
    groups = facts.select("user_id", "currency", "amount", "ts").distinct()
    quoted = asof_rates(groups, rates or reduced_rates(spark, source_dir), how="inner",
                        bounds=feed_segments(spark, source_dir))
    branch_one = quoted.select("user_id", exact_gbp("amount", F.col("rate")).alias("gbp"))
    branch_two = facts.where(is_target(F.col("currency"))).select(
        "user_id", exact_gbp("amount", F.lit(1)).alias("gbp"))
    return _total_per_user(branch_one.unionByName(branch_two))


# ---------------------------------------------------------------- latest

def spend_latest(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                 rates: DataFrame | None = None) -> DataFrame:
    """Total spend per user in GBP, each transaction at the newest GBP quote
    of its currency whatever its time; rate 1 when none or NULL."""
    facts = facts or reduced_transactions(spark, source_dir)
    latest = broadcast_if_small(latest_rates(rates or reduced_rates(spark, source_dir)))
    rated = facts.join(latest, facts["currency"] == latest["from_currency"], "left")
    return _total_per_user(rated.select("user_id", exact_gbp("amount", rate_or_one("rate")).alias("gbp")))


def spend_latest_by_user_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend in GBP per user and transaction currency at the newest GBP quote
    of each currency, the latest-rate twin of
    :func:`spend_asof_by_user_currency`."""
    facts = reduced_transactions(spark, source_dir)
    latest = broadcast_if_small(latest_rates(reduced_rates(spark, source_dir)))
    rated = facts.join(latest, facts["currency"] == latest["from_currency"], "left")
    return (rated.groupBy("user_id", "currency")
            .agg(exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("total_spent_gbp")))


def latest_rate_per_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction with the newest GBP quote of its currency and its
    exact converted amount."""
    facts = reduced_transactions(spark, source_dir).drop("er_id")
    latest = broadcast_if_small(latest_rates(reduced_rates(spark, source_dir)))
    rated = facts.join(latest, facts["currency"] == latest["from_currency"], "left")
    return rated.select("id", "user_id", "currency", "amount", "er_id", "rate",
                        exact_gbp("amount", rate_or_one("rate")).alias("amount_gbp"))


def spend_latest_max_join(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                          rates: DataFrame | None = None) -> DataFrame:
    """Spend per user by joining GBP quotes to each currency's newest quote
    time on time alone.

    ``m(c)`` is the greatest ts of currency ``c`` over all targets.  Every GBP
    quote whose ts equals some ``m(c)`` is kept once per such ``c``; a fact
    adds ``amount * rate`` once per kept quote of its currency, or
    ``amount`` when there is none.
    """
    facts = facts or reduced_transactions(spark, source_dir)
    rates = rates or reduced_rates(spark, source_dir)
    newest = (rates.where(F.col("ts").isNotNull()).groupBy("from_currency")
              .agg(F.max("ts").alias("m_ts")).select("m_ts"))
    kept = (gbp_quotes(rates).where(F.col("ts").isNotNull())
            .join(newest, F.col("ts") == F.col("m_ts"), "inner")
            .select(F.col("from_currency").alias("q_currency"), "rate"))
    kept = broadcast_if_small(kept)
    rated = facts.join(kept, facts["currency"] == kept["q_currency"], "left")
    return _total_per_user(rated.select("user_id", exact_gbp("amount", rate_or_one("rate")).alias("gbp")))


def spend_latest_distinct_on(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                             rates: DataFrame | None = None) -> DataFrame:
    """Spend per user keeping one fact (lowest id) per ``(ts, amount,
    currency)``; GBP facts use the newest quote from GBP to any target (1 if
    none), other currencies the newest quote to GBP and are dropped without
    one."""
    facts = facts or reduced_transactions(spark, source_dir)
    rates = rates or reduced_rates(spark, source_dir)
    kept = (facts.groupBy("ts", "amount", "currency")
            .agg(F.min(F.struct("id", "user_id")).alias("_k"))
            .select("currency", "amount", F.col("_k.user_id").alias("user_id")))
    to_gbp = broadcast_if_small(latest_rates(rates))
    from_gbp = latest_per_key(rates.where(is_target(F.col("from_currency"))),
                              ["from_currency"], [F.col("ts").isNotNull(), "ts", "id"],
                              ["id", "rate"]).select(F.col("rate").alias("gbp_rate"),
                                                     F.col("from_currency").alias("gbp_code"))
    from_gbp = broadcast_if_small(from_gbp)
    rated = (kept.join(to_gbp, kept["currency"] == to_gbp["from_currency"], "left")
             .join(from_gbp, kept["currency"] == from_gbp["gbp_code"], "left"))
    gbp = is_target(F.col("currency"))
    counted = rated.where(gbp | F.col("er_id").isNotNull())
    rate = F.when(gbp, rate_or_one("gbp_rate")).otherwise(rate_or_one("rate"))
    return _total_per_user(counted.select("user_id", exact_gbp("amount", rate).alias("gbp")))


# ---------------------------------------------------------------- stamped ids

def stamp_on_arrival(facts: DataFrame, raw_rates: DataFrame, target: str = TARGET,
                     **kw) -> DataFrame:
    """Facts with ``er_id`` replaced by the id of the quote into ``target``
    in force at their ts among quotes loaded at or before the fact."""
    return asof_join_visible(facts.drop("er_id"), gbp_quotes(raw_rates, target),
                             ["currency"], ["from_currency"], out="er_id", **kw)


def spend_stored_stamps(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                        rates: DataFrame | None = None) -> DataFrame:
    """Spend per user through rate ids stamped when each transaction arrived:
    later-loaded quotes never change a stamp."""
    facts = facts or reduced_transactions(spark, source_dir)
    stamped = stamp_on_arrival(facts, read_rates(spark, source_dir),
                               bounds=feed_segments(spark, source_dir))
    return spend_by_er_id(stamped, rates or reduced_rates(spark, source_dir))


def spend_by_supplied_er_id(spark: SparkSession, source_dir: str, facts: DataFrame | None = None,
                            rates: DataFrame | None = None) -> DataFrame:
    """Spend per user following the rate id each transaction arrived with;
    neither currency nor time is checked, and a missing id converts at 1."""
    return spend_by_er_id(facts or reduced_transactions(spark, source_dir),
                          rates or reduced_rates(spark, source_dir))


def rates_by_er_id(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """``facts`` with the ``rate`` of the quote that their ``er_id`` names,
    NULL if there is none."""
    # Facts without an id would all hash to one task, so they get various keys.
    spread = -1 - F.pmod(F.xxhash64("user_id", "amount"), F.lit(1 << 20))
    r = rates.select(F.col("id").alias("_r_id"), "rate")
    return (facts.withColumn("_key", F.coalesce("er_id", spread))
            .join(r, (F.col("_key") == F.col("_r_id")) & F.col("er_id").isNotNull(), "left").drop("_key", "_r_id"))


def spend_by_er_id(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Total spend per user in GBP, each fact at the quote its ``er_id`` names,
    1 without one."""
    rated = rates_by_er_id(facts.select("user_id", "amount", "er_id"), rates)
    return _total_per_user(rated.select("user_id", exact_gbp("amount", rate_or_one("rate")).alias("gbp")))


def spend_running_totals_by_load_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user GBP spend maintained one load day at a time.

    Each load day upserts the facts loaded that day: a fact's latest version
    of the day is stamped on arrival and converted, and replaces what its
    earlier version contributed (even under another user).  One row per
    ``(load_day, user_id)`` whose total changed that day: the day's change,
    the running total after the day (NULL while the user has only NULL
    amounts) and the number of facts counted.  The last row of each user
    equals the stored-stamp total.
    """
    raw = read_transactions(spark, source_dir).withColumn("load_day", F.to_date("loaded_at"))
    # Latest version of each id within each load day.
    versions = latest_version(raw.withColumn("_key", F.struct("id", "load_day")), key="_key") \
        .drop("_key")
    stamped = stamp_on_arrival(versions, read_rates(spark, source_dir),
                               bounds=feed_segments(spark, source_dir))
    rates = reduced_rates(spark, source_dir).select(F.col("id").alias("r_id"), "rate")
    with_id = stamped.where(F.col("er_id").isNotNull())
    priced = (with_id.join(rates, with_id["er_id"] == rates["r_id"], "left").drop("r_id")
              .unionByName(stamped.where(F.col("er_id").isNull())
                           .withColumn("rate", F.lit(None).cast("decimal(18,8)"))))
    valued = priced.select("id", "load_day", "user_id",
                           exact_gbp("amount", rate_or_one("rate")).alias("gbp"))
    prev = Window.partitionBy("id").orderBy("load_day")
    valued = (valued.withColumn("_prev_user", F.lag("user_id").over(prev))
              .withColumn("_prev_gbp", F.lag("gbp").over(prev))
              .withColumn("_has_prev", F.lag(F.lit(True)).over(prev)))
    plus = valued.select("load_day", "user_id", F.col("gbp").alias("d"),
                         F.col("gbp").isNotNull().cast("bigint").alias("dv"),
                         F.lit(1).cast("bigint").alias("df"))
    minus = valued.where(F.col("_has_prev")).select(
        "load_day", F.col("_prev_user").alias("user_id"), (-F.col("_prev_gbp")).alias("d"),
        (-F.col("_prev_gbp").isNotNull().cast("bigint")).alias("dv"), F.lit(-1).cast("bigint").alias("df"))
    daily = (plus.unionByName(minus).groupBy("load_day", "user_id")
             .agg(F.sum("d").cast("decimal(38,12)").alias("day_change_gbp"),
                  F.sum("dv").alias("_dv"), F.sum("df").alias("_df")))
    run = Window.partitionBy("user_id").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    out = (daily.withColumn("_total", F.sum("day_change_gbp").over(run))
           .withColumn("_valued", F.sum("_dv").over(run))
           .withColumn("facts", F.sum("_df").over(run)))
    return (out.select("load_day", "user_id", "day_change_gbp",
                       F.when(F.col("_valued") > 0, F.col("_total")).cast("decimal(38,12)")
                       .alias("total_spent_gbp"), "facts")
            .orderBy("load_day", F.asc_nulls_last("user_id")))


# ---------------------------------------------------------------- reconcile

def spend_variant_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, the totals of every spend formulation side by side, with
    flags where latest, as-of and stamped totals disagree."""
    variants = {
        "latest": spend_latest,
        "latest_max_join": spend_latest_max_join,
        "latest_distinct_on": spend_latest_distinct_on,
        "asof": spend_asof,
        "asof_distinct_on": spend_asof_distinct_on,
        "asof_union": spend_asof_union,
        "stored_stamps": spend_stored_stamps,
        "supplied_er_id": spend_by_supplied_er_id,
    }
    # One row per id is found once for all of them.
    facts = checkpointed(reduced_transactions(spark, source_dir))
    rates = checkpointed(reduced_rates(spark, source_dir))
    out = None
    for name, job in variants.items():
        part = job(spark, source_dir, facts, rates).select(F.col("user_id").alias("_user"), F.col("total_spent_gbp").alias(name))
        if out is None:
            out = part.withColumnRenamed("_user", "user_id")
            continue
        out = (out.join(part, out["user_id"].eqNullSafe(part["_user"]), "full")
               .select(F.coalesce("user_id", "_user").alias("user_id"),
                       *[out[c] for c in out.columns if c != "user_id"], part[name]))

    def differs(a: str, b: str):
        return ~F.col(a).eqNullSafe(F.col(b))

    return (out.select("user_id", *variants.keys())
            .withColumn("latest_vs_asof_differ", differs("latest", "asof"))
            .withColumn("asof_vs_stamped_differ", differs("asof", "stored_stamps"))
            .withColumn("variants_agree", F.size(F.array_distinct(F.array(
                *[F.coalesce(F.col(v).cast("string"), F.lit("null")) for v in variants]))) == 1)
            .orderBy(F.asc_nulls_last("user_id")))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the raw feeds (views ``transactions`` and
# ``exchange_rates``) that state what each job returns; tests compare them.
# ``t``/``r`` are the reduced feeds, ``g`` the GBP quotes with ties reduced to
# the greatest id, ``l`` the newest GBP quote per currency.

SPEND_ASOF_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)) AS total_spent_gbp
FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
GROUP BY t.user_id ORDER BY t.user_id NULLS LAST
"""

ASOF_RATE_PER_TRANSACTION_SQL = REDUCED_FEEDS_SQL + """
SELECT t.id, t.user_id, t.currency, t.amount, g.id AS er_id, g.rate,
       CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1) AS amount_gbp
FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
"""

SPEND_ASOF_BY_USER_CURRENCY_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, t.currency, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)) AS total_spent_gbp
FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
GROUP BY t.user_id, t.currency
"""

SPEND_ASOF_DAILY_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, CAST(t.ts AS DATE) AS day,
       SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)) AS total_spent_gbp
FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

SPEND_ASOF_DROP_UNQUOTED_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)) AS total_spent_gbp
FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
WHERE g.id IS NOT NULL OR t.currency = 'GBP'
GROUP BY t.user_id ORDER BY t.user_id NULLS LAST
"""

SPEND_ASOF_DISTINCT_ON_SQL = REDUCED_FEEDS_SQL + """,
k AS (SELECT * FROM t QUALIFY row_number() OVER (
        PARTITION BY ts, currency ORDER BY user_id NULLS LAST, amount NULLS LAST, id) = 1)
SELECT k.user_id, SUM(CAST(k.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)) AS total_spent_gbp
FROM k ASOF LEFT JOIN g ON k.currency = g.from_currency AND k.ts >= g.ts
GROUP BY k.user_id ORDER BY k.user_id NULLS LAST
"""

SPEND_ASOF_UNION_SQL = REDUCED_FEEDS_SQL + """,
d AS (SELECT DISTINCT user_id, currency, amount, ts FROM t),
b1 AS (SELECT d.user_id, CAST(d.amount AS DECIMAL(28,4)) * g.rate AS gbp
       FROM d ASOF JOIN g ON d.currency = g.from_currency AND d.ts >= g.ts),
b2 AS (SELECT user_id, CAST(amount AS DECIMAL(38,12)) AS gbp FROM t WHERE currency = 'GBP')
SELECT user_id, SUM(gbp) AS total_spent_gbp
FROM (SELECT * FROM b1 UNION ALL SELECT * FROM b2)
GROUP BY user_id ORDER BY user_id NULLS LAST
"""

SPEND_LATEST_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(l.rate, 1)) AS total_spent_gbp
FROM t LEFT JOIN l ON t.currency = l.from_currency
GROUP BY t.user_id ORDER BY t.user_id NULLS LAST
"""

LATEST_RATE_PER_TRANSACTION_SQL = REDUCED_FEEDS_SQL + """
SELECT t.id, t.user_id, t.currency, t.amount, l.id AS er_id, l.rate,
       CAST(t.amount AS DECIMAL(28,4)) * COALESCE(l.rate, 1) AS amount_gbp
FROM t LEFT JOIN l ON t.currency = l.from_currency
"""

SPEND_LATEST_MAX_JOIN_SQL = REDUCED_FEEDS_SQL + """,
m AS (SELECT from_currency, MAX(ts) AS m_ts FROM r WHERE ts IS NOT NULL GROUP BY from_currency),
e AS (SELECT q.from_currency, q.rate FROM r AS q JOIN m ON q.ts = m.m_ts WHERE q.to_currency = 'GBP')
SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(e.rate, 1)) AS total_spent_gbp
FROM t LEFT JOIN e ON t.currency = e.from_currency
GROUP BY t.user_id ORDER BY t.user_id NULLS LAST
"""

SPEND_LATEST_DISTINCT_ON_SQL = REDUCED_FEEDS_SQL + """,
k AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY ts, amount, currency ORDER BY id) = 1),
lg AS (SELECT * FROM r WHERE from_currency = 'GBP'
       QUALIFY row_number() OVER (ORDER BY ts DESC NULLS LAST, id DESC) = 1)
SELECT k.user_id,
       SUM(CAST(k.amount AS DECIMAL(28,4)) *
           CASE WHEN k.currency = 'GBP' THEN COALESCE((SELECT rate FROM lg), 1)
                ELSE COALESCE(l.rate, 1) END) AS total_spent_gbp
FROM k LEFT JOIN l ON k.currency = l.from_currency
WHERE k.currency = 'GBP' OR l.id IS NOT NULL
GROUP BY k.user_id ORDER BY k.user_id NULLS LAST
"""

SPEND_BY_SUPPLIED_ER_ID_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(r.rate, 1)) AS total_spent_gbp
FROM t LEFT JOIN r ON t.er_id = r.id
GROUP BY t.user_id ORDER BY t.user_id NULLS LAST
"""

# Stamp on arrival: among raw quotes loaded no later than the fact.
ARRIVAL_STAMPS_SQL = REDUCED_FEEDS_SQL + """,
cand AS (SELECT t.id AS tid, q.id AS qid, q.ts AS qts
         FROM t JOIN exchange_rates AS q
           ON q.to_currency = 'GBP' AND q.from_currency = t.currency
          AND q.ts <= t.ts AND q.loaded_at <= t.loaded_at),
best AS (SELECT tid, qid FROM cand QUALIFY row_number() OVER (PARTITION BY tid ORDER BY qts DESC, qid DESC) = 1),
s AS (SELECT t.*, best.qid AS stamp FROM t LEFT JOIN best ON t.id = best.tid)
"""

SPEND_STORED_STAMPS_SQL = ARRIVAL_STAMPS_SQL + """
SELECT s.user_id, SUM(CAST(s.amount AS DECIMAL(28,4)) * COALESCE(r.rate, 1)) AS total_spent_gbp
FROM s LEFT JOIN r ON s.stamp = r.id
GROUP BY s.user_id ORDER BY s.user_id NULLS LAST
"""

SPEND_LATEST_BY_USER_CURRENCY_SQL = REDUCED_FEEDS_SQL + """
SELECT t.user_id, t.currency, SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(l.rate, 1)) AS total_spent_gbp
FROM t LEFT JOIN l ON t.currency = l.from_currency
GROUP BY t.user_id, t.currency
"""
