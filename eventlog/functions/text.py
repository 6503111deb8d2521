"""Text clean-up applied to every string written to a flat table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine characters that flat-table text replaces with one space each, in
# this order: backslash, double quote, comma, semicolon, single quote, tab, NUL,
# carriage return and line feed.
SANITIZED_CHARS = "\\\",;'\t\x00\r\n"


def sanitize(col: Column | str) -> Column:
    """Replace each of the nine separator characters with one space.

    Nothing is trimmed or collapsed, and a null string becomes ``''``, so
    the result can always be written as one CSV field.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.coalesce(c, F.lit("")), SANITIZED_CHARS, " " * len(SANITIZED_CHARS))


def join_labels(labels: Column) -> Column:
    """Collapse an array of label names into one string.

    Each ``;`` inside a name becomes ``.,`` and the names are joined with
    ``;`` in list order; a null or empty list gives ``''``.  Null names are
    skipped by ``array_join``.
    """
    escaped = F.transform(F.coalesce(labels, F.array()), lambda name: F.replace(name, F.lit(";"), F.lit(".,")))
    return F.array_join(escaped, ";")
