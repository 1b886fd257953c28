"""Nesting and JSON record jobs: goldens, odd inputs and a brute-force
comparison on the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest

from brute_nest import file_result, key_text, loads, upload_result
from conftest import data_dir, feeds_dir
from tidemark.plans import nesting
from tidemark.sources.json_records import line_records

T0 = dt.datetime(2018, 4, 1)


def uploads_dir(spark, items):
    rows = [(i, f"f{i}.json", levels, T0, body) for i, (levels, body) in enumerate(items, start=1)]
    return feeds_dir(spark, json_uploads=rows)


def nest_results(spark, folder):
    return {r["upload_id"]: (r["status"], None if r["tree"] is None else loads(r["tree"]))
            for r in nesting.nest_uploads(spark, folder).collect()}


# Two records of the public exercise that the sample data comes from.
TWO_ROWS = ('[{"city": "Paris", "country": "FR", "currency": "EUR", "amount": 20},'
            ' {"city": "Lyon", "country": "FR", "currency": "EUR", "amount": 11.4}]')


def test_statuses_in_documented_order(spark):
    # Beside TWO_ROWS, bodies are made up, some deliberately truncated or misshapen.
    cases = [
        (["country"], None, "no_file"),
        ([], TWO_ROWS, "no_levels"),
        (None, TWO_ROWS, "no_levels"),
        (["country"], '[{"country": "FR"', "malformed"),
        (["country"], '{"country": "FR"}', "not_array"),
        (["country"], '[{"country": "FR"}, 3]', "not_array"),
        (["country"], '[{"country":"FR"},{"city":"Paris"}]', "key_sets_differ"),
        (["nope"], '[{"country":"FR"}]', "unknown_level"),
        (["Country"], '[{"country":"FR"}]', "unknown_level"),
        (["country", "country"], '[{"country":"FR"}]', "repeated_level"),
        (["tags"], '[{"tags":["a"]}]', "bad_level_value"),
        (["meta"], '[{"meta":{"a":1}}]', "bad_level_value"),
        (["country"], "[]", "ok"),
    ]
    folder = uploads_dir(spark, [(lv, body) for lv, body, _ in cases])
    got = nest_results(spark, folder)
    for i, (lv, body, status) in enumerate(cases, start=1):
        assert got[i][0] == status, (lv, body)
        assert got[i][0] == upload_result(body, lv)[0]
    assert got[len(cases)][1] == {}


def test_key_text_rules(spark):
    body = ('[{"k": 20, "v": 1}, {"k": 20.0, "v": 2}, {"k": "20", "v": 3}, {"k": true, "v": 4},'
            ' {"k": null, "v": 5}, {"k": "null", "v": 6}, {"k": 1.50, "v": 7}, {"k": " a", "v": 8},'
            ' {"k": "a", "v": 9}, {"k": -0.0, "v": 10}, {"k": 1e3, "v": 11}]')
    got = nest_results(spark, uploads_dir(spark, [(["k"], body)]))[1]
    assert got[0] == "ok"
    tree = got[1]
    assert [x["v"] for x in tree["20"]] == [1, 2, 3]
    assert [x["v"] for x in tree["null"]] == [5, 6]
    assert tree["true"] == [{"v": 4}] and tree["1.5"] == [{"v": 7}]
    assert tree[" a"] == [{"v": 8}] and tree["a"] == [{"v": 9}]
    assert tree["0"] == [{"v": 10}] and tree["1000"] == [{"v": 11}]
    assert key_text(loads("1e3")) == "1000"


def test_leaves_keep_order_and_duplicates(spark):
    body = '[{"a": "x", "n": 3}, {"a": "x", "n": 1}, {"a": "x", "n": 3}, {"a": "y", "n": 2}]'
    got = nest_results(spark, uploads_dir(spark, [(["a"], body), (["a", "n"], body)]))
    assert got[1][1] == {"x": [{"n": 3}, {"n": 1}, {"n": 3}], "y": [{"n": 2}]}
    assert got[2][1] == {"x": {"3": [{}, {}], "1": [{}]}, "y": {"2": [{}]}}


def line_rows(files):
    rows, lid = [], 0
    for fid, lines in files.items():
        for no, text in lines:
            lid += 1
            rows.append((lid, fid, no, f"landing/{fid}.jsonl", text, T0 + dt.timedelta(seconds=lid)))
    return rows


def test_record_lines_files(spark):
    # Made-up landed files; some lines are deliberately truncated or blank.
    rec = '{{"currency": "{c}", "country": "{k}", "city": "{t}", "amount": {a}}}'
    files = {
        1: [(2, rec.format(c="EUR", k="FR", t="Lyon", a=2)), (1, rec.format(c="EUR", k="FR", t="Paris", a=1)),
            (3, None), (4, "   "), (5, rec.format(c="GBP", k="UK", t="Leeds", a=3))],
        2: [(1, rec.format(c="EUR", k="FR", t="Paris", a=1)), (2, '{"currency": "EUR"')],
        3: [(1, rec.format(c="EUR", k="FR", t="Paris", a=1)), (2, '{"currency": "EUR", "country": "FR"}')],
        4: [(1, '{"currency": ["EUR"], "country": "FR", "city": "Paris"}')],
        5: [(1, '{"currency": "EUR", "country": "FR"}')],
        6: [(1, "[1, 2]")],
    }
    folder = feeds_dir(spark, record_lines=line_rows(files))
    rows = nesting.nest_record_lines(spark, folder).collect()
    got = {}
    for r in rows:
        status, tree = got.setdefault(r["file_id"], (r["status"], {}))
        if r["top_key"] is not None:
            tree[r["top_key"]] = loads(r["subtree"])
    for fid, lines in files.items():
        status, tree = file_result([t for _, t in sorted(lines)], ["currency", "country", "city"])
        assert got[fid] == (status, tree if status == "ok" else {}), fid
    assert got[1][1]["EUR"] == {"FR": {"Paris": [{"amount": 1}], "Lyon": [{"amount": 2}]}}
    assert [got[f][0] for f in sorted(got)] == ["ok", "malformed", "key_sets_differ", "bad_level_value",
                                           "unknown_level", "malformed"]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_nest_uploads_match_brute_force(spark, sample):
    folder = data_dir(sample)
    got = nest_results(spark, folder)
    con = duckdb.connect()
    rows = con.sql(f"SELECT upload_id, levels, body FROM '{folder}/json_uploads.parquet'").fetchall()
    assert len(got) == len(rows)
    for uid, levels, body in rows:
        assert got[uid] == upload_result(body, levels), uid


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_nest_record_lines_match_brute_force(spark, sample):
    folder = data_dir(sample)
    got = {}
    for r in nesting.nest_record_lines(spark, folder).collect():
        status, tree = got.setdefault(r["file_id"], (r["status"], {}))
        if r["top_key"] is not None:
            tree[r["top_key"]] = loads(r["subtree"])
    con = duckdb.connect()
    files = {}
    for fid, line in con.sql(f"SELECT file_id, line FROM '{folder}/record_lines.parquet' "
                             "ORDER BY file_id, line_no").fetchall():
        files.setdefault(fid, []).append(line)
    for fid, lines in files.items():
        status, tree = file_result(lines, ["currency", "country", "city"])
        assert got[fid] == (status, tree if status == "ok" else {}), fid


def _objects(lines):
    out = []
    for lid, fid, no, line in lines:
        try:
            v = loads(line) if line is not None else None
        except ValueError:
            v = None
        if isinstance(v, dict):
            out.append((lid, fid, no, v))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_line_shape_reports(spark, sample):
    folder = data_dir(sample)
    con = duckdb.connect()
    lines = con.sql(f"SELECT line_id, file_id, line_no, line FROM '{folder}/record_lines.parquet'").fetchall()
    objs = _objects(lines)
    first = {}
    for lid, fid, no, v in sorted(objs, key=lambda x: (x[1], x[2])):
        first.setdefault(fid, set(v))
    want = {}
    for lid, fid, no, v in objs:
        miss, extra = sorted(first[fid] - set(v)), sorted(set(v) - first[fid])
        if miss or extra:
            want[lid] = (fid, no, tuple(miss), tuple(extra))
    got = {r["line_id"]: (r["file_id"], r["line_no"], tuple(r["missing"]), tuple(r["extra"]))
           for r in nesting.check_uniform_keys(spark, folder).collect()}
    assert got == want
    sets = {}
    for lid, fid, no, v in objs:
        k = (fid, tuple(sorted(v)))
        n, m = sets.get(k, (0, no))
        sets[k] = (n + 1, min(m, no))
    got_sets = {(r["file_id"], tuple(r["keys"])): (r["records"], r["first_line_no"])
                for r in nesting.record_key_sets(spark, folder).collect()}
    assert got_sets == sets


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_upload_record_jobs(spark, sample):
    folder = data_dir(sample)
    con = duckdb.connect()
    ups = con.sql(f"SELECT upload_id, levels, body FROM '{folder}/json_uploads.parquet' ORDER BY upload_id").fetchall()
    want_records, want_ids, want_levels = {}, [], {}
    for uid, levels, body in ups:
        try:
            data = loads(body) if body is not None else None
        except ValueError:
            data = None
        if not isinstance(data, list):
            continue
        for pos, el in enumerate(data):
            want_records[(uid, pos)] = (el, tuple(sorted(el)) if isinstance(el, dict) else None)
            want_ids.append((uid, pos))
        if data and isinstance(data[0], dict):
            keys = set(data[0])
            if not levels:
                want_levels[uid] = ("no_levels", None)
            else:
                unknown = [x for i, x in enumerate(levels) if x not in keys and x not in levels[:i]]
                rep = [x for i, x in enumerate(levels) if levels.count(x) > 1 and x not in levels[:i]]
                if unknown:
                    want_levels[uid] = ("unknown_level", tuple(unknown))
                elif rep:
                    want_levels[uid] = ("repeated_level", tuple(rep))
    got = {(r["upload_id"], r["position"]): (loads(r["record"]), None if r["keys"] is None else tuple(r["keys"]))
           for r in nesting.json_uploads_records(spark, folder).collect()}
    assert got == want_records
    ids = sorted((r["record_id"], r["upload_id"], r["position"]) for r in nesting.assign_ids(spark, folder).collect())
    assert ids == [(i + 1, u, p) for i, (u, p) in enumerate(want_ids)]
    lv = {r["upload_id"]: (r["problem"], None if r["bad_levels"] is None else tuple(r["bad_levels"]))
          for r in nesting.check_levels(spark, folder).collect()}
    assert lv == want_levels


def test_upload_records_keep_key_order(spark):
    body = '[{"b": 20.0, "a": {"z": 1, "y": [1, 2]}}, "s", 3]'
    folder = uploads_dir(spark, [(["a"], body)])
    rows = {r["position"]: r for r in nesting.json_uploads_records(spark, folder).collect()}
    assert rows[0]["record"].startswith('{"b":') and list(json.loads(rows[0]["record"])) == ["b", "a"]
    assert json.loads(rows[1]["record"]) == "s" and json.loads(rows[2]["record"]) == 3
    assert list(rows[0]["keys"]) == ["a", "b"] and rows[1]["keys"] is None


def test_typed_lines(spark):
    # Made-up lines, including deliberately malformed ones.
    files = {1: [(1, '{"country": "FR", "city": " Nîmes", "currency": "EUR", "amount": 12.34565}'),
                 (2, '{"country": 3, "city": null, "currency": "EUR", "amount": "49.70"}'),
                 (3, '  {"currency": "EUR", "amount": -0.00005}  '),
                 (4, '{"amount": 123456789012345678901234567890}'),
                 (8, '{"amount": 0.000049999999999, "city": "a"}'),
                 (9, '{"amount": 2.5E-3}'),
                 (5, "[1]"), (6, None), (7, '{"amount": 20')]}
    folder = feeds_dir(spark, record_lines=line_rows(files))
    got = {r["line_no"]: r for r in nesting.record_lines_typed(spark, folder).collect()}
    assert got[1]["valid"] and got[1]["city"] == " Nîmes" and str(got[1]["amount"]) == "12.3457"
    assert got[2]["valid"] and got[2]["country"] is None and got[2]["city"] is None and got[2]["amount"] is None
    assert got[3]["valid"] and str(got[3]["amount"]) == "-0.0001"
    assert got[4]["valid"] and got[4]["amount"] is None
    assert str(got[8]["amount"]) == "0.0000" and str(got[9]["amount"]) == "0.0025"
    for no in (5, 6, 7):
        assert not got[no]["valid"] and got[no]["currency"] is None
    root = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir"), "quarantine", "record_lines")
    newest = sorted(os.listdir(root))[-1]
    assert spark.read.parquet(os.path.join(root, newest)).count() == 3


def test_nest_transactions_groups_by_currency_and_user(spark):
    folder = data_dir("sf0.001")
    got = {(r["currency"], r["user_id"]): [x["id"] for x in json.loads(r["transactions"])]
           for r in nesting.nest_transactions(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT coalesce(currency, 'null'), coalesce(CAST(user_id AS VARCHAR), 'null'), list(id ORDER BY id)
        FROM (SELECT DISTINCT id, currency, user_id FROM (
              SELECT *, max(loaded_at) OVER (PARTITION BY id) AS m FROM '{folder}/transactions.parquet')
              WHERE loaded_at = m)
        GROUP BY 1, 2""").fetchall()
    want = {(c, u): list(ids) for c, u, ids in rows}
    assert got == want


def test_only_whole_json_values_count(spark):
    # Made-up texts: second values after the first, blanks, large numbers.
    from tidemark.functions.columns import plain_number_text
    from tidemark.sources.json_records import line_records

    cases = {'{"a": 1}': True, ' {"a": 1}\t': True, '{"a": 1} {"a": 2}': False, '{"a": 1}, {"a": 2}': False,
             '{"a": 1}]': False, '[1]': False, 'null': False, '{"a"': False}
    lines = spark.createDataFrame([(t,) for t in [*cases, "\t", "\r"]], "line string")
    got = {r.line: r for r in line_records(lines).select("line", "blank", "is_object").collect()}
    assert {t: got[t].is_object for t in cases} == cases
    assert got["\t"].blank and got["\r"].blank and not got["[1]"].blank
    numbers = {"1.0E25": "1" + "0" * 25, "-1.5E-3": "-0.0015", "1.0E-20": "0." + "0" * 19 + "1", "1.25E1": "12.5",
               "20.0": "20", "0.0": "0", "100": "100"}
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert {r.t: r.p for r in df.select("t", plain_number_text("t").alias("p")).collect()} == numbers


def test_uploads_are_judged_without_a_shuffle(spark):
    uploads = spark.read.parquet(f"{uploads_dir(spark, [(['city'], TWO_ROWS)])}/json_uploads.parquet")
    status = nesting.upload_status(spark, uploads)
    assert [tuple(r) for r in status.select("upload_id", "status").collect()] == [(1, "ok")]
    assert "Exchange" not in status._jdf.queryExecution().executedPlan().toString()


def test_landed_files_are_judged_in_one_pass(spark):
    rows = [(1, 1, 1, "a", '{"city": "Rome"}', T0), (2, 1, 2, "a", '{"country": "IT"}', T0), (3, 1, 3, "a", " ", T0),
            (4, 2, 1, "b", '{"city": "Rome"}', T0), (5, 2, 2, "b", " ", T0), (6, 3, 1, "c", " ", T0), (7, 4, 1, "d", '{"city": [1]}', T0)]
    lines = line_records(spark.read.parquet(f"{feeds_dir(spark, record_lines=rows)}/record_lines.parquet"))
    status = nesting.line_file_status(lines, ["city"])
    assert dict(map(tuple, status.collect())) == {1: "key_sets_differ", 2: "ok", 3: "unknown_level", 4: "bad_level_value"}
    assert status._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
