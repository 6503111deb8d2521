"""Values that end in a line feed, and JSON objects that repeat a key."""

from __future__ import annotations

import json
from eventlog.session import configure
from eventlog.sources.archives import parse_event_lines

# A made-up event.
EVENT = {"id": "12", "type": "WatchEvent", "actor": {"id": 1, "login": "a"}, "repo": {"id": 2, "name": "a/b"},
         "payload": {"action": "started"}, "public": True, "created_at": "2015-01-01T00:00:00Z"}


def parsed(spark, *lines):
    rows = spark.createDataFrame([(str(i), line) for i, line in enumerate(lines)], "archive string, line string")
    configure(spark)
    return [(r["reason"], r["id"], r["type"]) for r in parse_event_lines(rows).orderBy("archive").collect()]


def test_a_repeated_key_has_its_last_value(spark):
    top = json.dumps(EVENT).replace('"type": ', '"type": "PushEvent", "type": ')
    deep = json.dumps(EVENT).replace('"action": ', '"action": 1, "action": ')
    assert parsed(spark, top, deep) == [(None, 12, "WatchEvent")] * 2


def test_a_line_feed_is_part_of_the_value(spark):
    lines = [json.dumps(EVENT | {"id": "12\n"}), json.dumps(EVENT | {"created_at": "2015-01-01T00:00:00Z\n"})]
    assert [reason for reason, _, _ in parsed(spark, *lines)] == ["bad_type", "bad_time"]
