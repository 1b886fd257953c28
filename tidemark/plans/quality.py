"""Data-quality reports on the feeds: key checks, quarantines and facts the
spend reports cannot convert.

Key checks replace the primary and foreign keys a database would enforce.
They are aggregates and anti joins, never self joins, so repeated ids are
counted map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, exact_sum, rate_or_one, varchar_fits
from tidemark.operators.asof import asof_join
from tidemark.operators.segments import ts_micros
from tidemark.sources.tables import (
    REDUCED_FEEDS_SQL, feed_segments, gbp_quotes, is_target, read_rates, read_transactions, reduced_rates, reduced_transactions)


def duplicate_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids on two or more rows: how many rows and how many distinct versions
    (all columns compared, NULLs equal)."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def duplicate_rate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary key check of the rate feed."""
    return duplicate_ids(read_rates(spark, source_dir))


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary key check of the transaction feed."""
    return duplicate_ids(read_transactions(spark, source_dir))


def dangling_er_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose supplied rate id names no quote (the foreign key)."""
    facts = reduced_transactions(spark, source_dir).where(F.col("er_id").isNotNull())
    ids = read_rates(spark, source_dir).select(F.col("id").alias("rate_id")).distinct()
    return (facts.join(ids, facts["er_id"] == ids["rate_id"], "left_anti")
            .select("id", "er_id"))


def quarantined_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quotes a typed load rejects: a code longer than three characters once
    trailing spaces beyond the third are cut.  Columns as delivered."""
    rates = reduced_rates(spark, source_dir)
    return rates.where(~(varchar_fits("from_currency") & varchar_fits("to_currency")))


def quarantined_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions a typed load rejects for a currency longer than three
    characters.  Columns as delivered."""
    return reduced_transactions(spark, source_dir).where(~varchar_fits("currency"))


def unconverted_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency transactions with no GBP quote in force, which the
    spend totals convert at rate 1, with the reason: ``null_currency``,
    ``null_ts``, ``never_quoted`` or ``before_first_quote``."""
    facts = reduced_transactions(spark, source_dir).where(~is_target(F.col("currency")))
    quotes = gbp_quotes(reduced_rates(spark, source_dir))
    rated = asof_join(facts, quotes, ["currency"], ["from_currency"], {"er_id": "id"},
                      bounds=feed_segments(spark, source_dir))
    missing = rated.where(F.col("er_id").isNull())
    quoted = (quotes.where(F.col("ts").isNotNull() & F.col("from_currency").isNotNull())
              .select(F.col("from_currency").alias("_quoted")).distinct())
    with_first = missing.join(quoted, missing["currency"] == quoted["_quoted"], "left")
    reason = (F.when(F.col("currency").isNull(), "null_currency")
              .when(F.col("ts").isNull(), "null_ts")
              .when(F.col("_quoted").isNull(), "never_quoted")
              .otherwise("before_first_quote"))
    return with_first.select("id", "user_id", "currency", "ts", reason.alias("reason"))


# A quote older than this at the time of the fact counts as stale.
STALE_AFTER_SECONDS = 3600


def stale_rate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions converted at a GBP quote more than an hour older than
    the transaction, with the quote used and its age in seconds: the effect
    of gaps in the rate feed on spend totals."""
    facts = reduced_transactions(spark, source_dir)
    quotes = gbp_quotes(reduced_rates(spark, source_dir))
    rated = asof_join(facts, quotes, ["currency"], ["from_currency"],
                      {"er_id": "id", "quote_ts": "ts"}, how="inner",
                      bounds=feed_segments(spark, source_dir))
    age = ((ts_micros("ts") - ts_micros("quote_ts")) / F.lit(1_000_000)).cast("decimal(18,6)")
    return (rated.withColumn("age_seconds", age)
            .where(F.col("age_seconds") > F.lit(STALE_AFTER_SECONDS))
            .select("id", "user_id", "currency", "ts", "er_id", "quote_ts", "age_seconds"))


def spend_by_rate_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per user in GBP split by the age of the quote each transaction
    was converted at: ``minute`` (under a minute), ``hour``, ``day``,
    ``older``, or ``none`` when no quote applied (converted at 1)."""
    facts = reduced_transactions(spark, source_dir)
    quotes = gbp_quotes(reduced_rates(spark, source_dir))
    rated = asof_join(facts, quotes, ["currency"], ["from_currency"],
                      {"er_id": "id", "rate": "rate", "quote_ts": "ts"},
                      bounds=feed_segments(spark, source_dir))
    age = ts_micros("ts") - ts_micros("quote_ts")
    band = (F.when(F.col("er_id").isNull(), "none")
            .when(age < F.lit(60_000_000), "minute")
            .when(age < F.lit(3_600_000_000), "hour")
            .when(age < F.lit(86_400_000_000), "day")
            .otherwise("older"))
    return (rated.groupBy("user_id", band.alias("rate_age"))
            .agg(exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("total_spent_gbp"),
                 F.count(F.lit(1)).alias("transactions")))


# ---------------------------------------------------------------- result SQL
# DuckDB statements stating what each report returns (see ``REDUCED_FEEDS_SQL``).

DUPLICATE_RATE_IDS_SQL = """
SELECT id, sum(n) AS rows, count(*) AS versions
FROM (SELECT id, ts, from_currency, to_currency, rate, loaded_at, count(*) AS n
      FROM exchange_rates GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT id, sum(n) AS rows, count(*) AS versions
FROM (SELECT id, er_id, ts, user_id, currency, amount, loaded_at, count(*) AS n
      FROM transactions GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

DANGLING_ER_IDS_SQL = REDUCED_FEEDS_SQL + """
SELECT id, er_id FROM t
WHERE er_id IS NOT NULL AND er_id NOT IN (SELECT id FROM exchange_rates)
"""

QUARANTINED_RATES_SQL = REDUCED_FEEDS_SQL + """
SELECT * FROM r
WHERE (length(from_currency) > 3 AND rtrim(substr(from_currency, 4), ' ') <> '')
   OR (length(to_currency) > 3 AND rtrim(substr(to_currency, 4), ' ') <> '')
"""

QUARANTINED_TRANSACTIONS_SQL = REDUCED_FEEDS_SQL + """
SELECT * FROM t WHERE length(currency) > 3 AND rtrim(substr(currency, 4), ' ') <> ''
"""

UNCONVERTED_TRANSACTIONS_SQL = REDUCED_FEEDS_SQL + """,
fq AS (SELECT DISTINCT from_currency FROM r
       WHERE to_currency = 'GBP' AND ts IS NOT NULL AND from_currency IS NOT NULL),
a AS (SELECT t.*, g.id AS gid FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts)
SELECT a.id, a.user_id, a.currency, a.ts,
       CASE WHEN a.currency IS NULL THEN 'null_currency'
            WHEN a.ts IS NULL THEN 'null_ts'
            WHEN fq.from_currency IS NULL THEN 'never_quoted'
            ELSE 'before_first_quote' END AS reason
FROM a LEFT JOIN fq ON a.currency = fq.from_currency
WHERE a.currency IS DISTINCT FROM 'GBP' AND a.gid IS NULL
"""

STALE_RATE_TRANSACTIONS_SQL = REDUCED_FEEDS_SQL + """
SELECT t.id, t.user_id, t.currency, t.ts, g.id AS er_id, g.ts AS quote_ts,
       CAST((epoch_us(t.ts) - epoch_us(g.ts)) / 1000000 AS DECIMAL(18,6)) AS age_seconds
FROM t ASOF JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts
WHERE epoch_us(t.ts) - epoch_us(g.ts) > 3600000000
"""

SPEND_BY_RATE_AGE_SQL = REDUCED_FEEDS_SQL + """,
a AS (SELECT t.user_id, t.amount, g.id AS er_id, g.rate, epoch_us(t.ts) - epoch_us(g.ts) AS age
      FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts)
SELECT user_id,
       CASE WHEN er_id IS NULL THEN 'none' WHEN age < 60000000 THEN 'minute'
            WHEN age < 3600000000 THEN 'hour' WHEN age < 86400000000 THEN 'day'
            ELSE 'older' END AS rate_age,
       SUM(CAST(amount AS DECIMAL(28,4)) * COALESCE(rate, 1)) AS total_spent_gbp,
       count(*) AS transactions
FROM a GROUP BY 1, 2
"""
