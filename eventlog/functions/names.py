"""Repository names: ``owner/name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def owner_last_slash(repo_name: Column) -> Column:
    """Everything before the last ``/``; ``''`` when there is none.

    ``a/b/c`` gives ``a/b``.  This is the default owner rule.
    """
    return F.regexp_extract(repo_name, r"(?s)^(.*)/", 1)


def owner_first_slash(repo_name: Column) -> Column:
    """Everything before the first ``/``; the whole name when there is none."""
    return F.regexp_replace(repo_name, r"(?s)/.*", "")


def owner_equals(repo_name: Column, owner: str, first_slash: bool = False) -> Column:
    """``owner(repo_name) == owner`` written so that Parquet can skip data.

    The regular expression itself cannot be pushed into the scan, but the
    equivalent prefix test can (``StringStartsWith``), and on a table
    clustered by ``repo_name`` it skips every row group outside the owner.
    """
    if first_slash:
        if owner == "" or "/" in owner:
            return owner_first_slash(repo_name) == F.lit(owner)
        return (repo_name == F.lit(owner)) | repo_name.startswith(owner + "/")
    rest = F.substring(repo_name, len(owner) + 2, 1 << 30)
    in_owner = repo_name.startswith(owner + "/") & ~rest.contains("/")
    if owner == "":
        # No slash at all, or a single slash at the very start.
        return ~repo_name.contains("/") | in_owner
    return in_owner
