"""Target currencies, entered quotes, landed spend, nested folders and the
rehearsal at scale, each against hand-worked values or a plain restatement."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import os
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from brute_nest import file_result, loads
from conftest import assert_same, data_dir, feeds_dir, rows_of, sql_rows
from tidemark.plans import entries, flattening, folders, generate, landed, migration, restatements, targets
from tidemark.sources.literals import literal_rows
from tidemark.sources.tables import REDUCED_FEEDS_SQL, read_rates, read_transactions

T0 = dt.datetime(2018, 4, 1)
HOUR = dt.timedelta(hours=1)


def quote(i, hours, source, target, rate):
    return (i, T0 + hours * HOUR, source, target, None if rate is None else D(rate), T0 + hours * HOUR)


def fact(i, hours, user, currency, amount):
    return (i, None, None if hours is None else T0 + hours * HOUR, user, currency, None if amount is None else D(amount), T0)


# ---------------------------------------------------------------- target currencies

RATES = [quote(1, 0, "USD", "GBP", "0.5"), quote(2, 0, "USD", "EUR", "0.8"), quote(3, 2, "USD", "GBP", "0.6"),
         quote(4, 3, "USD", "EUR", None), quote(5, 0, "EUR", "GBP", "0.9"), quote(6, 0, "USD", "HUF", "300")]
FACTS = [fact(1, 1, 1, "USD", "10"), fact(2, 2, 1, "USD", "10"), fact(3, 4, 1, "USD", "1"), fact(4, 1, 2, "EUR", "5"),
         fact(5, 1, 2, None, None), fact(6, None, 3, "USD", None)]
WANT = {(1, "GBP"): (D("11.6"), 0), (1, "EUR"): (D("17"), 1), (2, "GBP"): (D("4.5"), 1), (2, "EUR"): (D("5"), 1),
        (3, "GBP"): (None, 1), (3, "EUR"): (None, 1)}


def test_spend_in_target_currencies(spark):
    got = targets.spend_in_target_currencies(spark, feeds_dir(spark, RATES, FACTS), ("GBP", "EUR")).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == WANT
    assert [r[0] for r in got] == sorted(r[0] for r in got)


@pytest.mark.parametrize("n_segments", [None, 3])
def test_boards_carry_every_target(spark, n_segments):
    df = spark.createDataFrame(RATES, "id long, ts timestamp_ntz, from_currency string, to_currency string, rate decimal(18,8), loaded_at timestamp_ntz")
    boards = {r.id: (r.rate_0, r.rate_1) for r in targets.rate_boards(df, ("GBP", "EUR"), n_segments).collect()}
    assert boards == {1: (D("0.5"), None), 2: (D("0.5"), D("0.8")), 3: (D("0.6"), D("0.8")), 4: (D("0.6"), None), 5: (D("0.9"), None)}


def test_target_currencies_match_sql(spark):
    folder = data_dir("sf0.001")
    parts = [REDUCED_FEEDS_SQL.replace("to_currency = 'GBP'", f"to_currency = '{target}'") + f"""
        SELECT t.user_id, '{target}', SUM(CAST(t.amount AS DECIMAL(28,4)) * COALESCE(g.rate, 1)),
               count(*) FILTER (g.rate IS NULL AND t.currency IS DISTINCT FROM '{target}')
        FROM t ASOF LEFT JOIN g ON t.currency = g.from_currency AND t.ts >= g.ts GROUP BY t.user_id""" for target in targets.TARGETS]
    want = sum((sql_rows(folder, part) for part in parts), collections.Counter())
    assert_same(rows_of(targets.spend_in_target_currencies(spark, folder)), want)


# ---------------------------------------------------------------- entered quotes

# Quotes made up for the test.
ENTERED = [("2018-04-01", "NOK ", "GBP", "0.0905"), ("2018-04-01 00:00:00", "SEK", "GBP", "0.0845")]


def test_entered_quotes_change_only_their_span(spark):
    rates = [quote(1, 0, "USD", "GBP", "0.5"), quote(2, 4, "USD", "GBP", "0.7")]
    facts = [fact(1, 1, 1, "USD", "10"), fact(2, 3, 1, "USD", "10"), fact(3, 5, 2, "USD", "10"), fact(4, 3, None, "USD", "2"),
             fact(5, 3, 3, "NOK", "7"), fact(6, 3, 4, "USD", None)]
    folder = feeds_dir(spark, rates, facts)
    new = [("2018-04-01 02:00:00", "USD", "GBP", "0.6"), ("2018-04-01", "NOK", "GBP", "1")]
    got = {r[0]: (r[1], r[2]) for r in entries.enter_missing_quotes(spark, folder, new).collect()}
    assert got == {1: (D("10"), D("11")), None: (D("1"), D("1.2"))}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_entered_quotes_match_sql(spark, sample):
    folder = data_dir(sample)
    values = "(TIMESTAMP '2018-04-01', 'NOK', 0.0905), (TIMESTAMP '2018-04-01', 'SEK', 0.0845)"
    assert_same(rows_of(entries.enter_missing_quotes(spark, folder, ENTERED)),
                sql_rows(folder, entries.entered_quotes_sql(values)))


def test_literals_are_coerced_or_refused(spark):
    schema = "at TIMESTAMP_NTZ, code VARCHAR(3), rate DECIMAL(6,2)"
    assert list(map(tuple, literal_rows(spark, [("2018-04-01", "NOK  ", "1.5"), (None, None, None)], schema).collect())) == [
        (T0, "NOK", D("1.50")), (None, None, None)]
    with pytest.raises(ValueError, match="at = soon; code = EURO; rate = 12345.6"):
        literal_rows(spark, [("soon", "EURO", "1"), ("2018-04-01", "EUR", "12345.6")], schema)


# ---------------------------------------------------------------- landed records

def test_landed_spend_by_city(spark):
    """Every landed line once more in plain Python."""
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    lines = con.execute(f"select line, received_at from '{folder}/record_lines.parquet'").fetchall()
    quotes = con.execute(f"create view exchange_rates as select * from '{folder}/exchange_rates.parquet'") and con.execute(
        f"create view transactions as select * from '{folder}/transactions.parquet'") and con.execute(
        REDUCED_FEEDS_SQL + "select from_currency, ts, rate from g order by ts").fetchall()
    records, spent = collections.Counter(), {}
    for line, received_at in lines:
        try:
            record = loads(line or "")
        except ValueError:
            continue
        if not isinstance(record, dict):
            continue
        place = tuple(v if isinstance(v := record.get(k), str) else None for k in ("country", "city"))
        records[place] += 1
        amount = record.get("amount")
        if isinstance(amount, bool) or not isinstance(amount, (int, D)):
            continue
        with decimal.localcontext(prec=60):
            amount = D(amount).quantize(D("0.0001"), rounding=decimal.ROUND_HALF_UP)
            rate = [r for c, ts, r in quotes if c == record.get("currency") and ts <= received_at][-1:] or [None]
            if abs(amount) < 10 ** 14:
                spent[place] = spent.get(place, 0) + amount * (1 if rate[0] is None else rate[0])
    got = {(r[0], r[1]): (r[2], r[3]) for r in landed.landed_spend_by_city(spark, folder).collect()}
    assert got == {place: (n, spent.get(place)) for place, n in records.items()}


# ---------------------------------------------------------------- folders

def test_landed_records_are_parsed_before_the_join(spark):
    folder = feeds_dir(spark, record_lines=[(1, 1, 1, "a", '{"currency": "GBP", "amount": 2}', T0)])
    spend = landed.landed_spend_by_city(spark, folder)
    assert [tuple(row) for row in spend.collect()] == [(None, None, 1, D(2))]
    assert "parse_json" not in spend._jdf.queryExecution().optimizedPlan().toString()


def test_nest_json_folder(spark, scratch):
    """Files made up for the test, valid and broken ones."""
    one, two = '{"city": "Rome", "n": 1}', '{"n": 2.0, "city": "Rome", "n": 3}'
    files = {
        "a.json": f"[{one}, {two}]", "b.jsonl": f"{one}\r\n\n{two}\n", "empty.json": "[]", "nothing.json": "",
        "blank.jsonl": "\n \n", "object.json": one, "cut.json": f"[{one}", "mixed.json": f"[{one}, 3]", "cut.jsonl": f'{one}\n{{"n":\n',
        "keys.jsonl": f'{one}\n{{"n": 1}}\n', "level.json": '[{"n": 1}]', "value.json": '[{"city": [1], "n": 1}]', "other.txt": "x"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30")
    try:
        got = {r.file: (r.status, r.tree and json.loads(r.tree)) for r in folders.nest_json_folder(spark, scratch, ["city"]).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rome = {"Rome": [{"n": 1}, {"n": 3}]}
    assert got == {
        "a.json": ("ok", rome), "b.jsonl": ("ok", rome), "empty.json": ("ok", {}), "blank.jsonl": ("ok", {}), "object.json": ("malformed", None), "cut.json": ("malformed", None),
        "mixed.json": ("malformed", None), "cut.jsonl": ("malformed", None), "keys.jsonl": ("key_sets_differ", None),
        "level.json": ("unknown_level", None), "value.json": ("bad_level_value", None)}


def test_long_line_files_keep_their_order(spark, scratch):
    lines = [json.dumps({"city": f"C{i % 3}", "n": i}) for i in range(5000)]
    for name in ("x.jsonl", "y.jsonl"):
        with open(os.path.join(scratch, name), "w") as file:
            file.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for row in folders.nest_json_folder(spark, scratch, ["city"]).collect():
            assert loads(row.tree) == file_result(lines, ["city"])[1]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


# ---------------------------------------------------------------- rehearsal at scale

def test_real_scale_spend(spark):
    folder = feeds_dir(spark, [quote(1, 0, "USD", "GBP", "0.5"), (2, None, "USD", "GBP", D("3"), T0)], FACTS)
    minute = dt.timedelta(minutes=1)
    got = generate.real_scale_spend(spark, folder, T0, T0 + 24 * HOUR, minute, 2 * generate.SECOND)
    total = got.agg(F.sum("transactions"), F.sum("stamped"), F.count("*"), F.min("user_id"), F.max("user_id"),
                    F.count_if(F.expr("spent_by_stamp = spent_by_time")),
                    F.count_if(F.expr("stamped <= transactions"))).first()
    assert tuple(total[2:]) == (1001, 0, 1000, 1001, 1001)
    assert total[0] == 43201 and 43201 - 1000 < total[1] <= 43201


# ---------------------------------------------------------------- cross rates


# ---------------------------------------------------------------- migration

@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_migrated_tables_match_sql(spark, sample):
    folder = data_dir(sample)
    got = migration.migrate_to_keyed_tables(spark, read_rates(spark, folder), read_transactions(spark, folder))
    assert_same(rows_of(got), sql_rows(folder, migration.MIGRATED_TRANSACTIONS_SQL))


def test_broken_keys_are_refused(spark):
    known = spark.createDataFrame([(1,), (2,)], "id long")
    with pytest.raises(ValueError, match="1 rates"):
        migration.check_keys(known.unionByName(known.limit(1)), known.withColumn("er_id", F.lit(1)))
    with pytest.raises(ValueError, match="1 rate ids"):
        migration.check_keys(known, known.withColumn("er_id", F.lit(7)))


# ---------------------------------------------------------------- restatements

def test_restated_days(spark):
    hour, day = HOUR, 24 * HOUR
    quotes = [(1, T0, "USD", "GBP", D("0.5"), T0), (1, T0, "USD", "GBP", D("0.6"), T0 + day)]  # corrected after the close
    facts = [(1, None, T0 + hour, 1, "USD", D("10"), T0 + hour), (2, None, T0 + hour, 2, "GBP", D("1"), T0 + hour),
             (2, None, T0 + hour, 2, "GBP", D("3"), T0 + 2 * hour), (3, None, T0 + hour, 3, "GBP", D("4"), T0 + day),
             (4, None, T0 + hour, 4, "GBP", D("5"), T0 + hour), (4, None, T0 + hour, 4, "GBP", D("7"), T0 + 2 * day)]
    got = {r.user_id: tuple(r)[1:] for r in restatements.restated_daily_spend(spark, feeds_dir(spark, quotes, facts)).collect()}
    first = dt.date(2018, 4, 1)
    assert got == {1: (first, D(5), D(6), D(0)), 3: (first, D(0), D(4), D(4)), 4: (first, D(5), D(7), D(0))}


def test_restated_days_read_transactions_once(spark):
    facts = [(1, None, T0 + HOUR, 1, "GBP", D("4"), T0 + 24 * HOUR)]
    restated = restatements.restated_daily_spend(spark, feeds_dir(spark, transactions=facts))
    assert restated.count() == 1
    plan = restated._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Relation" in line and "user_id" in line]


def test_restated_days_match_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(rows_of(restatements.restated_daily_spend(spark, folder)), sql_rows(folder, restatements.RESTATED_DAILY_SPEND_SQL))


# ---------------------------------------------------------------- flattening

def test_documents_flatten_to_their_records(spark):
    deep = '{"GB": {"20": [{"n": 1}, {"n": 1}], "a \\"b\\"": [{}]}, "null": {"x": [{"n": [1, {"m": null}]}]}}'
    documents = spark.createDataFrame([(1, ["country", "size"], deep), (2, ["city"], '{"Rome": [{"a": "b"}]}'), (3, ["city"], "{}")],
                                      "upload_id long, levels array<string>, tree string")
    got = sorted((r.upload_id, r.level_values, r.position, json.loads(r.record)) for r in flattening.flatten_documents(documents).collect())
    assert got == [
        (1, ["GB", "20"], 0, {"country": "GB", "size": "20", "n": 1}), (1, ["GB", "20"], 1, {"country": "GB", "size": "20", "n": 1}),
        (1, ["GB", 'a "b"'], 0, {"country": "GB", "size": 'a "b"'}),
        (1, ["null", "x"], 0, {"country": "null", "size": "x", "n": [1, {"m": None}]}), (2, ["Rome"], 0, {"city": "Rome", "a": "b"})]
