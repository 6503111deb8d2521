"""Column expressions used inside the jobs; all run inside the JVM."""

from eventlog.functions.hashes import bytes_to_hex, hex_to_bytes, is_hex40, zero_hash
from eventlog.functions.names import owner_equals, owner_first_slash, owner_last_slash
from eventlog.functions.text import join_labels, sanitize
from eventlog.functions.times import (
    archive_day,
    archive_hour,
    archive_name,
    chunk_start,
    is_iso_datetime,
    month_end,
    month_key,
    month_label,
    parse_iso_datetime,
    utc_iso_seconds,
)

__all__ = [
    "archive_day",
    "archive_hour",
    "archive_name",
    "bytes_to_hex",
    "chunk_start",
    "hex_to_bytes",
    "is_hex40",
    "is_iso_datetime",
    "join_labels",
    "month_end",
    "month_key",
    "month_label",
    "owner_equals",
    "owner_first_slash",
    "owner_last_slash",
    "parse_iso_datetime",
    "sanitize",
    "utc_iso_seconds",
    "zero_hash",
]
