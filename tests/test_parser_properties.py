"""The archive-line classifier against an independent Python classifier on
generated, deliberately damaged events (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlog.sources.archives import parse_event_lines

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
TIMES = ["2015-09-30T20:00:00-08:00", "2016-02-29T23:59:59Z", "2015-02-30T00:00:00Z", "2017/05/06 10:00", "",
         "2018-01-01T00:00:00", "2018-01-01 00:00:00Z", "2018-01-01T00:00:00.123Z", "2018-13-01T00:00:00Z"]
WRONG = [None, 1, 1.5, True, "7", "x", [1], {"a": 1}, 2 ** 63]


def classify(line: str) -> str | None:
    try:
        o = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(o, dict):
        return "not_json"
    if any(k not in o for k in ("id", "type", "actor", "repo", "created_at", "payload")):
        return "missing_field"
    for parent, keys in (("actor", ("id", "login")), ("repo", ("id", "name"))):
        if isinstance(o[parent], dict) and any(k not in o[parent] for k in keys):
            return "missing_field"

    def is_int(x):
        return type(x) is int and -(2 ** 63) <= x < 2 ** 63

    ok = (
        isinstance(o["id"], str) and re.fullmatch(r"[0-9]+", o["id"]) is not None and int(o["id"]) < 2 ** 63
        and isinstance(o["type"], str)
        and isinstance(o["actor"], dict) and is_int(o["actor"]["id"]) and isinstance(o["actor"]["login"], str)
        and isinstance(o["repo"], dict) and is_int(o["repo"]["id"]) and isinstance(o["repo"]["name"], str)
        and isinstance(o["created_at"], str) and isinstance(o["payload"], dict)
    )
    if not ok:
        return "bad_type"
    t = o["created_at"]
    if not ISO.fullmatch(t):
        return "bad_time"
    try:
        dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return "bad_time"
    return None


def base_event(i: int) -> dict:
    return {"id": str(1000 + i), "type": "PushEvent", "actor": {"id": i, "login": f"u{i}"},
            "repo": {"id": 7, "name": "o/r"}, "created_at": "2015-06-01T00:00:00Z", "payload": {"size": 1}}


PATHS = [("id",), ("type",), ("actor",), ("repo",), ("created_at",), ("payload",), ("actor", "id"),
         ("actor", "login"), ("repo", "id"), ("repo", "name")]
MUTATION = st.one_of(
    st.tuples(st.just("drop"), st.sampled_from(PATHS)),
    st.tuples(st.just("case"), st.sampled_from(PATHS)),
    st.tuples(st.just("set"), st.tuples(st.sampled_from(PATHS), st.sampled_from(range(len(WRONG))))),
    st.tuples(st.just("time"), st.sampled_from(TIMES)),
    st.tuples(st.just("cut"), st.integers(1, 60)),
    st.tuples(st.just("array"), st.just(None)),
    st.tuples(st.just("none"), st.just(None)),
)


def mutate(i: int, mutations) -> str:
    e = base_event(i)
    cut = None
    for kind, arg in mutations:
        if not isinstance(e, dict):
            break
        if kind in ("drop", "case", "set"):
            path = arg[0] if kind == "set" else arg
            holder = e
            for k in path[:-1]:
                holder = holder.get(k) if isinstance(holder, dict) else None
            if not isinstance(holder, dict) or path[-1] not in holder:
                continue
            if kind == "drop":
                del holder[path[-1]]
            elif kind == "case":
                holder[path[-1].capitalize()] = holder.pop(path[-1])
            else:
                holder[path[-1]] = WRONG[arg[1]]
        elif kind == "time":
            e["created_at"] = arg
        elif kind == "cut":
            cut = arg
        elif kind == "array":
            e = [e]
    line = json.dumps(e)
    return line[:cut] if cut else line


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(MUTATION, max_size=3), min_size=5, max_size=40))
def test_reasons_match_python_classifier(spark, batches):
    lines = [mutate(i, m) for i, m in enumerate(batches)] + [""]
    df = spark.createDataFrame([("2015-06-01-0.json.gz", x) for x in lines], "archive string, line string")
    got = {r.line: r.reason for r in parse_event_lines(df).select("line", "reason").collect()}
    assert got == {x: classify(x) for x in lines}
    good = parse_event_lines(df).where(F.col("reason").isNull()).select("id", "created_at").collect()
    for r in good:
        assert r.id is not None and r.created_at is not None


INT_TEXT = st.sampled_from(["1", "0", "-5", "+7", "007", "9223372036854775807", "9223372036854775808", "", "1.0",
                            "x", " 1", "1e3"])
HEX_TEXT = st.sampled_from(["ab" * 20, "AB" * 20, "0" * 40, "ab" * 19, "zz" + "a" * 38, "", "a" * 41])
TEXT = st.sampled_from(["bo", "", " ", "a/b"])


def first_bad(row: list[str]) -> str | None:
    names = ["id", "actor_id", "actor_login", "repo_id", "repo_name", "created_at", "head", "before", "size",
             "distinct_size"]

    def int_ok(x):
        return re.fullmatch(r"[+-]?[0-9]+", x) is not None and -(2 ** 63) <= int(x) < 2 ** 63

    def time_ok(x):
        if not ISO.fullmatch(x):
            return False
        try:
            dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
        except ValueError:
            return False
        return True

    checks = [int_ok, int_ok, bool, int_ok, bool, time_ok,
              lambda x: re.fullmatch("[0-9a-fA-F]{40}", x) is not None,
              lambda x: re.fullmatch("[0-9a-fA-F]{40}", x) is not None, int_ok, int_ok]
    for name, check, value in zip(names, checks, row):
        if not check(value):
            return name
    return None


ROW = st.tuples(INT_TEXT, INT_TEXT, TEXT, INT_TEXT, TEXT, st.sampled_from(TIMES), HEX_TEXT, HEX_TEXT, INT_TEXT,
                INT_TEXT)


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_push_typing_matches_python(spark, rows):
    from eventlog.operators.typing import PUSH_TEXT_COLUMNS, type_pushes

    staged = spark.createDataFrame([("p", str(i), *r) for i, r in enumerate(rows)],
                                   ", ".join(f"{c} string" for c in ["path", "line", *PUSH_TEXT_COLUMNS]))
    got = {int(r.line): r.reject_column for r in type_pushes(staged).collect()}
    assert got == {i: first_bad(list(r)) for i, r in enumerate(rows)}
