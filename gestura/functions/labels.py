"""Label and path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_label(col) -> Column:
    """The label without surrounding white space (tabs, CR and LF included)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def label_slug(col) -> Column:
    """File-name slug: each run outside ASCII letters and digits becomes one '_',
    then '_' is removed from both ends. Case is kept; accented letters are outside."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, "[^A-Za-z0-9]+", "_"), "^_+|_+$", "")


def base_name(col) -> Column:
    """The part of a path after its last '/'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, "([^/]*)$", 1)


def label_from_path(col) -> Column:
    """Base name of a path cut before its first dot (whole name if none)."""
    return F.substring_index(base_name(col), ".", 1)
