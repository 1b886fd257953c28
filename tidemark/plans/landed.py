"""Spend records from landed files, priced as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_gbp, exact_sum, rate_or_one
from tidemark.operators.asof import asof_join
from tidemark.plans.nesting import typed_fields
from tidemark.session import checkpointed, run_output_dir
from tidemark.sources.json_records import line_records
from tidemark.sources.tables import feed_size, gbp_quotes, read_table, reduced_rates


def landed_spend_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and spend in GBP per country and city of all landed lines, each
    at the GBP rate in force when its line arrived, 1 without one.  Lines that
    hold something else than a JSON object go to ``quarantine/landed_spend``."""
    lines = line_records(read_table(spark, source_dir, "record_lines"))
    (lines.where("not is_object and not blank").select("line_id", "file_id", "line_no", "path", "line", "received_at")
     .write.mode("errorifexists").parquet(run_output_dir(spark, "quarantine", "landed_spend")))
    # Both sides of the join to come need the fields, which are costly to parse.
    records = checkpointed(lines.where("is_object").select("received_at", *typed_fields()))
    rated = asof_join(records, gbp_quotes(reduced_rates(spark, source_dir)), ["currency"], ["from_currency"], {"rate": "rate"},
                      fact_ts="received_at", size_hint=feed_size(spark, source_dir, ("record_lines", "exchange_rates")))
    return rated.groupBy("country", "city").agg(
        F.count("*").alias("records"),
        exact_sum(exact_gbp("amount", rate_or_one("rate"))).alias("total_spent_gbp"))
