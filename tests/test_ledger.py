"""Reports from stored tables: loaded once, stamped once, read many times."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import assert_same, data_dir, feeds_dir, rows_of, sql_rows
from tidemark.plans import ledger, loads

T0 = dt.datetime(2018, 4, 1)
HOUR = dt.timedelta(hours=1)
RATES = [
    (1, T0, "USD", "GBP", D("0.5"), T0),
    (2, T0 + HOUR, "USD", "GBP", D("0.7"), T0 + 5 * HOUR),        # comes late
    (3, T0, "EURO", "GBP", D("0.9"), T0),                         # the code does not fit
    (4, T0, "CHF", "GBP", None, T0),
]
FACTS = [
    (1, 99, T0 + 2 * HOUR, 7, "USD", D("10"), T0 + 2 * HOUR),     # before quote 2 was known
    (2, None, T0 + 2 * HOUR, 7, "USD  ", D("10"), T0 + 6 * HOUR),  # after it
    (3, None, T0 + HOUR, 8, "EURO", D("4"), T0 + HOUR),           # quarantined
    (4, None, T0 + HOUR, 9, "CHF", D("3"), T0 + HOUR),
    (5, None, T0 + HOUR, None, "GBP", None, T0 + HOUR),
]


def test_report_reads_stored_tables_only(spark, monkeypatch):
    folder = feeds_dir(spark, RATES, FACTS)
    want = {7: D("12"), 9: D("3"), None: None}
    assert {r[0]: r[1] for r in ledger.load_then_report_spend(spark, folder).collect()} == want

    def unexpected(*args, **kwargs):
        raise AssertionError("a report neither loads nor stamps")
    monkeypatch.setattr(ledger, "load_ledger", unexpected)
    monkeypatch.setattr(loads, "stamp_on_arrival", unexpected)
    again = ledger.report_spend(spark, folder)
    assert {r[0]: r[1] for r in again.collect()} == want
    assert not any(folder in file for file in again.inputFiles())
    (_, bad_rates), (facts, bad_facts) = ledger.ledger_tables(spark, folder)
    assert [r.id for r in bad_rates.current().collect()] == [3]
    assert [r.id for r in bad_facts.current().collect()] == [3]
    assert {r.id: r.er_id for r in facts.current().collect()} == {1: 1, 2: 2, 4: 4, 5: None}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_matches_sql(spark, sample):
    folder = data_dir(sample)
    assert_same(rows_of(ledger.load_then_report_spend(spark, folder)), sql_rows(folder, ledger.LOAD_THEN_REPORT_SPEND_SQL))


def test_larger_sides_are_not_broadcast(spark):
    from tidemark.operators.small_sides import broadcast_if_small

    side = spark.createDataFrame([(i, D("1.5"), T0) for i in range(4)], "id long, rate decimal(18,8), ts timestamp_ntz")
    assert broadcast_if_small(side, 3) is side
    small = broadcast_if_small(side, 4)
    assert small.schema == side.schema and sorted(small.collect()) == sorted(side.collect())
