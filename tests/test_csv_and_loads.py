"""Flat CSV parsing, typing, export round trip, merge and file selection."""

from __future__ import annotations

import gzip
import os
import tempfile
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventlog.operators import flatten
from eventlog.operators.typing import type_flat_table

# Invented CSV lines covering both quoting styles and malformed input.
LINES = [
    ('"1",2,"a b",4,"o/r","2015-01-01T00:00:00Z","aa","bb",1,1', ["1", "2", "a b", "4", "o/r",
                                                                  "2015-01-01T00:00:00Z", "aa", "bb", "1", "1"]),
    ('1,2,,4,o/r,2015,"x""y",bb,,', ["1", "2", "", "4", "o/r", "2015", 'x"y', "bb", "", ""]),
    ("", [""]),
    ("\\N", ["\\N"]),
    ('"",""', ["", ""]),
    ('"open', None),
    ('a,"b"c', None),
]


FIELD_TEXT = st.text(st.sampled_from(list('ab ,"é;') + ["x"]), max_size=6)


def test_a_number_too_large_for_its_column_is_rejected(spark):
    columns = [("id", "bigint"), ("merged", "int")]
    typed, ok = type_flat_table(F.split("line", ","), columns)
    rows = spark.createDataFrame([("1,1",), ("2,99999999999",)], "line string").select(*typed, ok.alias("ok")).collect()
    assert [tuple(r) for r in rows] == [(1, 1, True), (2, None, False)]


PUSH_LINE = '{id},2,ann,3,ann/x,2016-0{month}-01T00:00:00Z,' + "a" * 40 + "," + "b" * 40 + ",1,1"


def _push_lines(spark, *ids_and_months):
    rows = [("2016-01-01/2016-01-01_pushevent.csv.gz", PUSH_LINE.format(id=i, month=m), None) for i, m in ids_and_months]
    return spark.createDataFrame(rows, "path string, line string, received_at timestamp")
