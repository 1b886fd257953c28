"""Plain-Python statement of the nesting rules, used only to check the Spark
jobs on small tables.  Documents are processed one at a time in memory."""

from __future__ import annotations

import decimal
import json


def loads(text):
    return json.loads(text, parse_float=decimal.Decimal)


def key_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, decimal.Decimal):
        s = format(v.normalize(), "f")
        return "0" if s in ("-0", "") else s
    if isinstance(v, float):
        return key_text(decimal.Decimal(repr(v)))
    raise TypeError(type(v))


def nest(records, levels):
    tree = {}
    for rec in records:
        node = tree
        for i, lv in enumerate(levels):
            k = key_text(rec[lv])
            if i == len(levels) - 1:
                node.setdefault(k, []).append({f: v for f, v in rec.items() if f not in levels})
            else:
                node = node.setdefault(k, {})
    return tree


def upload_result(body, levels):
    """(status, tree) for one upload, following the documented order."""
    if body is None:
        return "no_file", None
    if not levels:
        return "no_levels", None
    try:
        data = loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(data, list) or any(not isinstance(e, dict) for e in data):
        return "not_array", None
    if not data:
        return "ok", {}
    first = set(data[0])
    if any(set(e) != first for e in data):
        return "key_sets_differ", None
    if any(lv not in first for lv in levels):
        return "unknown_level", None
    if len(set(levels)) < len(levels):
        return "repeated_level", None
    if any(isinstance(e[lv], (list, dict)) for e in data for lv in levels):
        return "bad_level_value", None
    return "ok", nest(data, levels)


def file_result(lines, levels):
    """(status, {top_key: subtree}) for one landed file; ``lines`` are the
    line texts in line order."""
    recs = []
    for line in lines:
        if line is None or not line.strip():
            continue
        try:
            v = loads(line)
        except ValueError:
            return "malformed", None
        if not isinstance(v, dict):
            return "malformed", None
        recs.append(v)
    if not recs:
        return "unknown_level", None
    first = set(recs[0])
    if any(set(r) != first for r in recs):
        return "key_sets_differ", None
    if any(lv not in first for lv in levels):
        return "unknown_level", None
    if any(isinstance(r[lv], (list, dict)) for r in recs for lv in levels):
        return "bad_level_value", None
    return "ok", nest(recs, levels)
