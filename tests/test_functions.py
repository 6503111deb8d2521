"""Scalar column functions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlog.functions import (
    archive_day,
    archive_hour,
    archive_name,
    bytes_to_hex,
    chunk_start,
    hex_to_bytes,
    owner_equals,
    owner_first_slash,
    owner_last_slash,
    parse_iso_datetime,
    sanitize,
)

NAME_CHARS = st.sampled_from(list("ab/A-.\n é"))
NAMES = st.lists(st.text(NAME_CHARS, max_size=8), min_size=1, max_size=30)
OWNERS = st.sampled_from(["", "a", "a/b", "ab", "A", "a b", "é"])


@settings(max_examples=25, deadline=None)
@given(names=NAMES, owner=OWNERS)
def test_owner_prefix_form_equals_regex_form(spark, names, owner):
    df = spark.createDataFrame([(n,) for n in names], "repo_name string")
    for first in (False, True):
        rule = owner_first_slash if first else owner_last_slash
        rows = df.select(
            (rule(F.col("repo_name")) == F.lit(owner)).alias("regex"),
            owner_equals(F.col("repo_name"), owner, first).alias("prefix"),
        ).collect()
        assert all(r.regex == r.prefix for r in rows)


def test_owner_rules(spark):
    df = spark.createDataFrame([("a/b/c",), ("solo",), ("x/y",)], "n string")
    got = [(r.last, r.first) for r in df.select(owner_last_slash(F.col("n")).alias("last"),
                                                  owner_first_slash(F.col("n")).alias("first")).collect()]
    assert got == [("a/b", "a"), ("", "solo"), ("x", "x")]


def test_sanitize_and_hashes(spark):
    # Made-up text holding each of the nine replaced characters.
    text = 'a\\b"c,d;e\'f\tg\x00h\ri\nj'
    df = spark.createDataFrame([(text, "ab" * 20), (None, "abc")], "t string, h string")
    rows = df.select(sanitize(F.col("t")).alias("s"), bytes_to_hex(hex_to_bytes(F.col("h"))).alias("x")).collect()
    assert rows[0].s == "a b c d e f g h i j" and rows[0].x == "ab" * 20
    assert rows[1].s == "" and rows[1].x is None


def test_times_and_archive_names(spark):
    df = spark.createDataFrame(
        [("2015-09-30T20:00:00-08:00", "2015-01-05-7.json.gz"), ("2015-02-30T00:00:00Z", "2015-01-05-24.json.gz"),
         ("2015-06-01 00:00:00", "x.json.gz")], "t string, a string")
    rows = df.select(
        parse_iso_datetime(F.col("t")).alias("ts"), archive_hour(F.col("a")).alias("h"), archive_day(F.col("a")).alias("d"),
    ).collect()
    assert rows[0].ts == dt.datetime(2015, 10, 1, 4) and rows[0].h == dt.datetime(2015, 1, 5, 7)
    assert rows[0].d == dt.date(2015, 1, 5)
    assert rows[1].ts is None and rows[1].h is None
    assert rows[2].ts is None and rows[2].h is None
    one = spark.createDataFrame([(dt.datetime(2016, 2, 29, 3),)], "ts timestamp")
    r = one.select(archive_name(F.col("ts")).alias("n"), chunk_start(F.col("ts"), 7 * 86400).alias("c")).first()
    assert r.n == "2016-02-29-3.json.gz"
    assert (r.c - dt.datetime(1970, 1, 1)).total_seconds() % (7 * 86400) == 0 and r.c <= dt.datetime(2016, 2, 29, 3)
