"""Strict 64-bit id parsing and the legacy comma-list text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is an optionally signed run of ASCII digits, nothing else: no blanks,
# no '\r', no decimal point.  Spark's cast alone would trim blanks.
ID_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """``text`` as BIGINT when it is exactly a signed decimal integer in range, else NULL."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def is_strict_long(text: Column) -> Column:
    """True when :func:`strict_long` yields a value; NULL input gives False."""
    return F.coalesce(strict_long(text).isNotNull(), F.lit(False))


def parse_id_list(text: Column) -> Column:
    """Legacy list ``"1,2,"`` → ``[1, 2]``.

    Empty pieces are dropped (so a missing final comma reads the same), every
    other piece becomes a BIGINT or a NULL element, order and repeats are kept.
    A NULL list stays NULL.
    """
    pieces = F.filter(F.split(text, ",", -1), lambda p: p != F.lit(""))
    return F.transform(pieces, strict_long)


def format_id_list(ids: Column) -> Column:
    """``[1, 2]`` → ``"1,2,"``: every id in decimal followed by a comma."""
    return F.array_join(F.transform(ids, lambda x: F.concat(x.cast("string"), F.lit(","))), "")
