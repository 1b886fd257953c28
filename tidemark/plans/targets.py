"""Spend in several target currencies at once.

Instead of one as-of join per target, the quotes of each source currency are
first turned into a board: after every quote, the newest rate to each target.
Facts then look up one board, so they are scanned once for any number of
targets, and only the short quote table is widened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, exact_sum, rate_or_one
from tidemark.operators.asof import asof_join
from tidemark.operators.segments import SEG, segment_boundaries, segmented_fill, with_segment
from tidemark.sources.tables import feed_segments, feed_size, reduced_rates, reduced_transactions

TARGETS = ("GBP", "EUR", "USD", "HUF")


def rate_boards(quotes: DataFrame, targets: Sequence[str], n_segments: int | None = None,
                size_hint: int | None = None) -> DataFrame:
    """``(from_currency, ts, id, rate_0, rate_1, ...)``: for each quote to one
    of ``targets``, the newest rate to every target up to then.  A quote with
    a NULL rate takes the place of the one before it."""
    boards = quotes.where(F.col("to_currency").isin(*targets) & F.col("from_currency").isNotNull() & F.col("ts").isNotNull())
    bounds = segment_boundaries([boards.select("ts")], "ts", n_segments=n_segments, size_hint=size_hint)
    boards = with_segment(boards.select("from_currency", "to_currency", "ts", "id", "rate"), "ts", bounds)
    for i, target in enumerate(targets):
        boards = segmented_fill(
            boards.withColumn(f"_own_{i}", F.when(F.col("to_currency") == target, F.struct("rate"))),
            ["from_currency"], ["ts", "id"], f"_own_{i}", f"_board_{i}", last_segment=len(bounds))
    return boards.drop(SEG).select("from_currency", "ts", "id",
                         *[F.col(f"_board_{i}.rate").alias(f"rate_{i}") for i in range(len(targets))])


def spend_in_target_currencies(spark: SparkSession, source_dir: str, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Spend per user in each of ``targets`` at the rates in force, and how many
    transactions had no rate to it and so count at 1.  A transaction in the
    target currency itself is never counted as unconverted."""
    facts = reduced_transactions(spark, source_dir).select("user_id", "currency", "ts", "amount")
    boards = rate_boards(reduced_rates(spark, source_dir), targets,
                         size_hint=feed_size(spark, source_dir, ("exchange_rates",)))
    rates = [f"rate_{i}" for i in range(len(targets))]
    rated = asof_join(facts, boards, ["currency"], ["from_currency"], {r: r for r in rates},
                      bounds=feed_segments(spark, source_dir))
    per_target = rated.select("user_id", "currency", "amount", F.explode(F.array(*[
        F.struct(F.lit(target).alias("target_currency"), F.col(r).alias("rate")) for target, r in zip(targets, rates)])).alias("_t")
    ).select("user_id", "currency", "amount", "_t.*")
    foreign = F.coalesce(F.col("currency") != F.col("target_currency"), F.lit(True))
    return (per_target.groupBy("user_id", "target_currency")
            .agg(exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("total_spent"),
                 F.count_if(F.col("rate").isNull() & foreign).alias("unconverted"))
            .orderBy(F.asc_nulls_last("user_id"), "target_currency"))
