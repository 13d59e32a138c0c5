"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL part, so a NULL and an empty string hash differently.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts rendered as text and joined by '-'.

    Dates render as ISO ``yyyy-MM-dd``, which is Spark's string cast.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
