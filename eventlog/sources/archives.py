"""Hourly event archives: raw lines to typed event envelopes.

Each archive line is one JSON event.  A line is parsed once into a Spark
``VARIANT``; the envelope is checked field by field against its JSON type
(``schema_of_variant`` on scalars only, never on whole objects), and the
payload stays a variant for the per-type flatteners, so no line is parsed
twice.  Everything here is a narrow transformation: no shuffle.

Reasons a line is bad, the first that applies:

``not_json``       not exactly one JSON object (blank lines included)
``missing_field``  a required envelope key absent (a key in the wrong case
                   counts as absent)
``bad_type``       a required envelope value of the wrong JSON type
``bad_time``       ``created_at`` not an ISO-8601 date-time with a zone
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.functions.times import parse_iso_datetime

ENVELOPE_COLUMNS = ["id", "type", "actor_id", "actor_login", "repo_id", "repo_name", "created_at"]
SCAN_COLUMNS = ENVELOPE_COLUMNS + ["payload", "archive"]

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# Casting a variant to a one-field struct succeeds exactly for JSON objects
# (missing fields become null); it never serialises the object.
_OBJECT_PROBE = "struct<_probe:int>"


def _is_object(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, _OBJECT_PROBE).isNotNull()


def _json_type(v: Column, path: str) -> Column:
    # Null when the key is absent; 'VOID' for a JSON null.
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_event_lines(lines: DataFrame, line_col: str = "line", archive_col: str = "archive") -> DataFrame:
    """Parse archive lines into envelopes plus a ``reason`` (null when good).

    Output columns: ``archive``, ``line``, the envelope columns, ``payload_v``
    (the payload as a variant) and ``reason``.  Envelope values are null on
    bad lines.  The payload's JSON text is added only by
    :func:`with_payload_text`, since serialising it is the costliest step
    and most jobs never read it.

    The parser ignores whatever follows a value, so a line is parsed as the
    first of two elements of an array.  The second is the line's own hash: it
    is only found there when the line holds exactly one value.

    The work is split over three projections (parse, extract, decide) so
    that every variant lookup is generated once; Catalyst does not merge
    projections that would repeat a non-trivial expression.
    """
    line = F.col(line_col)
    stage1 = lines.select(
        F.col(archive_col).alias("archive"),
        line.alias("line"),
        F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line), F.lit("]"))).alias("_v"),
    )
    v = F.col("_v")
    stage2 = stage1.select(
        "archive",
        "line",
        (
            F.coalesce(F.try_variant_get(v, "$[1]", "bigint") != F.xxhash64(F.col("line")), F.lit(True)) | ~_is_object(v, "$[0]")
        ).alias("_not_json"),
        _json_type(v, "$[0].id").alias("_id_t"),
        _json_type(v, "$[0].type").alias("_type_t"),
        _json_type(v, "$[0].actor.id").alias("_aid_t"),
        _json_type(v, "$[0].actor.login").alias("_alogin_t"),
        _json_type(v, "$[0].repo.id").alias("_rid_t"),
        _json_type(v, "$[0].repo.name").alias("_rname_t"),
        _json_type(v, "$[0].created_at").alias("_ts_t"),
        F.try_variant_get(v, "$[0].actor", "variant").isNull().alias("_actor_absent"),
        F.try_variant_get(v, "$[0].repo", "variant").isNull().alias("_repo_absent"),
        _is_object(v, "$[0].actor").alias("_actor_obj"),
        _is_object(v, "$[0].repo").alias("_repo_obj"),
        _is_object(v, "$[0].payload").alias("_payload_obj"),
        F.try_variant_get(v, "$[0].id", "string").alias("_id_text"),
        F.try_variant_get(v, "$[0].type", "string").alias("_type"),
        F.try_variant_get(v, "$[0].actor.id", "bigint").alias("_actor_id"),
        F.try_variant_get(v, "$[0].actor.login", "string").alias("_actor_login"),
        F.try_variant_get(v, "$[0].repo.id", "bigint").alias("_repo_id"),
        F.try_variant_get(v, "$[0].repo.name", "string").alias("_repo_name"),
        F.try_variant_get(v, "$[0].created_at", "string").alias("_ts_text"),
        F.try_variant_get(v, "$[0].payload", "variant").alias("_payload_v"),
    )
    c = F.col
    id_value = F.when(c("_id_text").rlike(r"^[0-9]+\z"), c("_id_text").try_cast("bigint"))
    missing = (
        c("_id_t").isNull()
        | c("_type_t").isNull()
        | c("_actor_absent")
        | c("_repo_absent")
        | c("_ts_t").isNull()
        | c("_payload_v").isNull()
        | (c("_actor_obj") & (c("_aid_t").isNull() | c("_alogin_t").isNull()))
        | (c("_repo_obj") & (c("_rid_t").isNull() | c("_rname_t").isNull()))
    )
    bad_type = (
        (c("_id_t") != "STRING")
        | id_value.isNull()
        | (c("_type_t") != "STRING")
        | ~c("_actor_obj")
        | ~c("_repo_obj")
        | ~c("_aid_t").isin(_INTEGER_TYPES)
        | (c("_alogin_t") != "STRING")
        | ~c("_rid_t").isin(_INTEGER_TYPES)
        | (c("_rname_t") != "STRING")
        | (c("_ts_t") != "STRING")
        | ~c("_payload_obj")
    )
    stage3 = stage2.select(
        "archive",
        "line",
        id_value.alias("_id"),
        parse_iso_datetime(c("_ts_text")).alias("_created_at"),
        "_not_json", "_type", "_actor_id", "_actor_login", "_repo_id", "_repo_name", "_payload_v",
        missing.alias("_missing"),
        bad_type.alias("_bad_type"),
    )
    reason = (
        F.when(c("_not_json"), F.lit("not_json"))
        .when(c("_missing"), F.lit("missing_field"))
        .when(c("_bad_type"), F.lit("bad_type"))
        .when(c("_created_at").isNull(), F.lit("bad_time"))
    )
    stage4 = stage3.select("*", reason.alias("reason"))
    good = c("reason").isNull()

    def on_good(col: Column) -> Column:
        return F.when(good, col)

    decided = stage4.select(
        "archive",
        "line",
        on_good(c("_id")).alias("id"),
        on_good(c("_type")).alias("type"),
        on_good(c("_actor_id")).alias("actor_id"),
        on_good(c("_actor_login")).alias("actor_login"),
        on_good(c("_repo_id")).alias("repo_id"),
        on_good(c("_repo_name")).alias("repo_name"),
        on_good(c("_created_at")).alias("created_at"),
        on_good(c("_payload_v")).alias("payload_v"),
        "reason",
    )
    return _pin(decided)


def _pin(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed below this point.

    A filter such as ``reason IS NULL`` would otherwise be pushed through the
    projections above and have every variant lookup (and the JSON parse
    itself) inlined into it, evaluating each many times per line.  Filters
    are never pushed below a generator whose output they read, so a
    one-element ``inline`` keeps each lookup evaluated exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def fail_on_bad_lines(parsed: DataFrame) -> DataFrame:
    """Fail-fast policy: the job stops with an error naming the archive and
    reason of a bad line, instead of setting bad lines aside."""
    message = F.concat(F.lit("bad archive line in "), F.col("archive"), F.lit(": "), F.col("reason"))
    # A filter (not a dropped column, which the optimizer would prune) so
    # the check runs on every line.
    return parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def good_events(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_event_lines` that are good events."""
    return parsed.where(F.col("reason").isNull())


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_event_lines` that are bad: archive, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("archive", "line", "reason")


def with_payload_text(events: DataFrame) -> DataFrame:
    """Add ``payload``, the payload's JSON text."""
    return events.withColumn("payload", F.to_json(F.col("payload_v")))


def scan_events(lines: DataFrame) -> DataFrame:
    """Good events with the scan columns (envelope, payload text, archive)."""
    return with_payload_text(good_events(parse_event_lines(lines))).select(*SCAN_COLUMNS)


def read_archive_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read newline-delimited JSON archives (gzip or plain) as archive lines.

    Each gzip file is one task (gzip does not split).  The archive column is
    the file's name, taken from the file-source metadata, so events keep the
    hour they were archived under.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.col("_metadata.file_name").alias("archive"),
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"),
    )


# The good lines of ``event_lines`` in plain SQL (DuckDB's JSON functions),
# stated independently of the variant-based parser above.
GOOD_EVENTS_SQL = r"""
SELECT archive, line,
       CAST(json_extract_string(line, '$.id') AS BIGINT) AS id,
       json_extract_string(line, '$.type') AS type,
       CAST(json_extract(line, '$.actor.id') AS BIGINT) AS actor_id,
       json_extract_string(line, '$.actor.login') AS actor_login,
       CAST(json_extract(line, '$.repo.id') AS BIGINT) AS repo_id,
       json_extract_string(line, '$.repo.name') AS repo_name,
       CAST(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ) AS created_at,
       json_extract(line, '$.payload') AS payload
FROM event_lines
WHERE json_valid(line) AND ltrim(line) LIKE '{%' AND rtrim(line) LIKE '%}'
  AND json_type(line, '$.id') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(line, '$.id'), '[0-9]+')
  AND try_cast(json_extract_string(line, '$.id') AS BIGINT) IS NOT NULL
  AND json_type(line, '$.type') = 'VARCHAR'
  AND json_type(line, '$.actor') = 'OBJECT'
  AND json_type(line, '$.actor.id') IN ('BIGINT', 'UBIGINT')
  AND json_type(line, '$.actor.login') = 'VARCHAR'
  AND json_type(line, '$.repo') = 'OBJECT'
  AND json_type(line, '$.repo.id') IN ('BIGINT', 'UBIGINT')
  AND json_type(line, '$.repo.name') = 'VARCHAR'
  AND json_type(line, '$.payload') = 'OBJECT'
  AND json_type(line, '$.created_at') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(line, '$.created_at'),
                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)')
  AND try_cast(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ) IS NOT NULL
"""

SCAN_EVENT_ARCHIVES_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT id, type, actor_id, actor_login, repo_id, repo_name, created_at, archive FROM good
"""
