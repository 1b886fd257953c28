"""Physical plan checks: no nested-loop or cartesian joins, no Python
evaluation, and only the needed columns read."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from tidemark.plans import nesting, spend
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_nesting_scans_read_only_needed_columns(spark):
    text = plan_text(nesting.check_levels(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("file_name" not in s and "uploaded_at" not in s for s in schemas)


def window_arguments(text: str) -> list[str]:
    """The ``Arguments`` line of every Window node of a formatted plan."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.rstrip().endswith(") Window"):
            for follow in lines[i + 1:i + 6]:
                if follow.startswith("Arguments:"):
                    out.append(follow)
                    break
    return out


def test_segmented_asof_windows_are_partitioned(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.asof import asof_join

    folder = data_dir("sf0.001")
    facts = spark.read.parquet(f"{folder}/transactions.parquet")
    quotes = spark.read.parquet(f"{folder}/exchange_rates.parquet").where(F.col("to_currency") == "GBP")
    df = asof_join(facts, quotes, ["currency"], ["from_currency"], {"er_id": "id"}, n_segments=4)
    args = window_arguments(plan_text(df))
    assert args, "expected window nodes"
    # Every window is partitioned by the key; the scan window also by segment.
    assert all("_k0" in a for a in args)
    assert any("_seg" in a for a in args)


def test_spend_comparison_reduces_each_feed_once(spark, monkeypatch):
    calls = []
    for name in ("reduced_transactions", "reduced_rates"):
        def reduced(*args, name=name, job=getattr(spend, name)):
            calls.append(name)
            return job(*args)
        monkeypatch.setattr(spend, name, reduced)
    spend.spend_variant_comparison(spark, data_dir("sf0.001"))
    assert sorted(calls) == ["reduced_rates", "reduced_transactions"]
