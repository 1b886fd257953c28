"""Property: flattening a nested tree gives back its input records, with
their key texts and remaining fields, in input order per leaf."""

from __future__ import annotations

import datetime as dt
import json

import decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from brute_nest import key_text, loads
from conftest import feeds_dir
from tidemark.plans import nesting

VALUES = st.one_of(st.sampled_from(["a", "b", " a", "A", "20", "null", "ü"]),
                   st.integers(min_value=-3, max_value=30), st.booleans(), st.none(),
                   st.sampled_from([1.5, 20.0, 0.25]))
FIELDS = ["k1", "k2", "k3", "v"]


@st.composite
def upload(draw):
    n = draw(st.integers(min_value=1, max_value=12))
    records = [{f: draw(VALUES) for f in FIELDS} for _ in range(n)]
    depth = draw(st.integers(min_value=1, max_value=3))
    levels = draw(st.permutations(FIELDS[:3]))[:depth]
    return records, list(levels)


def same_number(v):
    """Numbers compare by value (20 and 20.0 are equal), as in parsed JSON."""
    if isinstance(v, dict):
        return {k: same_number(x) for k, x in v.items()}
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return decimal.Decimal(str(v)).normalize()
    return v


def flatten(tree, depth, prefix=()):
    if depth == 0:
        return [(prefix, same_number(item)) for item in tree]
    out = []
    for k, child in tree.items():
        out.extend(flatten(child, depth - 1, prefix + (k,)))
    return out


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=list(HealthCheck))
@given(st.lists(upload(), min_size=1, max_size=3))
def test_flatten_returns_input(spark, uploads):
    t0 = dt.datetime(2018, 4, 1)
    rows = [(i, f"u{i}.json", levels, t0, json.dumps(records))
            for i, (records, levels) in enumerate(uploads, start=1)]
    got = {r["upload_id"]: r for r in nesting.nest_uploads(spark, feeds_dir(spark, json_uploads=rows)).collect()}
    for i, (records, levels) in enumerate(uploads, start=1):
        assert got[i]["status"] == "ok"
        flat = flatten(loads(got[i]["tree"]), len(levels))
        want = [(tuple(key_text(loads(json.dumps(r[lv]))) for lv in levels),
                 same_number({f: loads(json.dumps(v)) for f, v in r.items() if f not in levels}))
                for r in records]
        # Same multiset, and the same order within each leaf.
        assert sorted(map(repr, flat)) == sorted(map(repr, want))
        for path in {p for p, _ in want}:
            assert [x for p, x in flat if p == path] == [x for p, x in want if p == path]
