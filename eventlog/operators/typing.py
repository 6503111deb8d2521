"""Typing and validation of staged flat rows.

A staged row holds text fields.  Each table declares which fields are
integers and which is the event time; a row loads only when every such
field converts, and otherwise is rejected with the first failing column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.functions.hashes import hex_to_bytes, is_hex40
from eventlog.functions.times import month_key, parse_iso_datetime

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

PUSH_TEXT_COLUMNS = [
    "id", "actor_id", "actor_login", "repo_id", "repo_name", "created_at", "head", "before", "size", "distinct_size",
]


def to_bigint(text: Column) -> Column:
    """A base-10 integer that fits in 64 bits, else null."""
    return F.when(F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)), text.try_cast("bigint"))


def staged_pushes(fields: Column) -> list[Column]:
    """The ten text fields of a staged push row from its field array."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(PUSH_TEXT_COLUMNS)]


def type_pushes(staged: DataFrame) -> DataFrame:
    """Type staged push rows, adding ``reject_column`` (null when valid).

    Output: path, line (when present), the typed push columns, ``month``
    and ``reject_column``.
    """
    c = F.col
    typed = {
        "id": to_bigint(c("id")),
        "actor_id": to_bigint(c("actor_id")),
        "repo_id": to_bigint(c("repo_id")),
        "created_at": parse_iso_datetime(c("created_at")),
        "head": hex_to_bytes(c("head")),
        "before": hex_to_bytes(c("before")),
        "size": to_bigint(c("size")),
        "distinct_size": to_bigint(c("distinct_size")),
    }
    checks = [
        ("id", typed["id"].isNull()),
        ("actor_id", typed["actor_id"].isNull()),
        ("actor_login", F.coalesce(c("actor_login"), F.lit("")) == ""),
        ("repo_id", typed["repo_id"].isNull()),
        ("repo_name", F.coalesce(c("repo_name"), F.lit("")) == ""),
        ("created_at", typed["created_at"].isNull()),
        ("head", ~is_hex40(c("head"))),
        ("before", ~is_hex40(c("before"))),
        ("size", typed["size"].isNull()),
        ("distinct_size", typed["distinct_size"].isNull()),
    ]
    reject = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reject = F.when(failed, F.lit(name)).otherwise(reject)
    keep = [x for x in ("path", "line", "received_at") if x in staged.columns]
    out = staged.select(
        *keep,
        typed["id"].alias("id"),
        typed["actor_id"].alias("actor_id"),
        c("actor_login"),
        typed["repo_id"].alias("repo_id"),
        c("repo_name"),
        typed["created_at"].alias("created_at"),
        typed["head"].alias("head"),
        typed["before"].alias("before"),
        typed["size"].alias("size"),
        typed["distinct_size"].alias("distinct_size"),
        reject.alias("reject_column"),
    )
    return out.withColumn("month", month_key(F.col("created_at")))


PUSH_COLUMNS = ["id", "actor_id", "actor_login", "repo_id", "repo_name", "created_at", "head", "before", "size",
                "distinct_size"]
TYPED_PUSH_COLUMNS = PUSH_COLUMNS + ["month"]


def valid(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_column").isNull()).select(*TYPED_PUSH_COLUMNS)


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_column").isNotNull()).select("path", "line", "reject_column")


def type_flat_table(fields: Column, columns: list[tuple[str, str]]) -> tuple[list[Column], Column]:
    """Typed columns of any flat table from its field array, and a column
    that is true when the row loads (every integer converts and the event
    time is ISO-8601).  Text columns are kept as they are."""
    out: list[Column] = []
    ok = F.size(fields) == len(columns)
    for i, (name, dtype) in enumerate(columns):
        raw = F.get(fields, i)
        if dtype in ("bigint", "int"):
            v = to_bigint(raw).try_cast(dtype)
            ok = ok & v.isNotNull()
            out.append(v.alias(name))
        elif dtype == "timestamp":
            v = parse_iso_datetime(raw)
            ok = ok & v.isNotNull()
            out.append(v.alias(name))
        else:
            out.append(raw.alias(name))
    return out, F.coalesce(ok, F.lit(False))
