"""Commit hashes: 40 hexadecimal digits in text, 20 bytes when stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX40 = r"^[0-9a-fA-F]{40}\z"

# Twenty zero bytes: the 'before' hash of a push that creates a branch.
ZERO_HASH_HEX = "0" * 40


def is_hex40(col: Column) -> Column:
    return F.coalesce(col.rlike(HEX40), F.lit(False))


def hex_to_bytes(col: Column) -> Column:
    """Decode a 40-digit hash; anything else gives null.

    ``unhex`` alone pads odd lengths and accepts short input, so the shape
    is checked first.
    """
    return F.when(is_hex40(col), F.unhex(col))


def bytes_to_hex(col: Column) -> Column:
    """Lowercase hex text of a binary value (Spark's ``hex`` is uppercase)."""
    return F.lower(F.hex(col))


def zero_hash() -> Column:
    return F.unhex(F.lit(ZERO_HASH_HEX))
