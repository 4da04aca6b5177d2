"""Surrogate keys: MD5 over an ordered list of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null part before hashing, so that ('a', null) and
# ('a', '') get different keys.  No platform code, numeric id or date takes it.
SURROGATE_NULL = "__null__"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the columns cast to text and joined by ``-``.

    Each part is cast to string first (dates print as ``yyyy-MM-dd``) and a
    null part becomes :data:`SURROGATE_NULL`.  The coalesce must come before
    ``concat_ws``, which would otherwise skip nulls silently.  The separator is
    not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` collide; keys hash
    platform codes, digit ids and dates, which never hold ``-`` ambiguously.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
