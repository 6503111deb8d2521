"""Column expressions for texts that run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.session import work_path

#: ASCII white space, and every ASCII character that is no letter or digit.
WHITE_SPACE = r"[ \t-\r]+"
NOT_WORD = r"[\x00-/:-`{-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses
    it inside a lambda: the optimizer would put the expression itself there
    and compute it again for each element."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does just that to ASCII texts, faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(translated)


def split_words(text: Column, gap: str) -> Column:
    """The non-empty pieces of ``text`` between ``gap`` matches (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def window_hashes(words: Column, width: int, step: int = 1) -> Column:
    """Hashes of all runs of ``width`` words, in order; none if there are fewer.

    With a ``step`` only every so many words of a run are hashed: faster, for
    callers that compare the runs themselves afterwards.
    """
    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(0, width, step)]))

    return bind(words, hashes)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lost executors don't
    lose it, and its size is known when the next join is planned."""
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
