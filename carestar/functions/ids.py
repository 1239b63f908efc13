"""Ids in a form that takes less room while rows move between tasks.

Ids are UUIDs in lower case: 36 characters for 16 bytes that don't compress.
Joins and groupings on the short form give the same rows, because two ids have
the same short form only if they are equal. Any other text is possible too, but gets longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_MARK = bytearray(17)  # stands before other text, which is thus longer than any UUID


def short_id(id_: Column) -> Column:
    """A UUID's 16 bytes, or a mark and the text; NULL for NULL."""
    return F.when(id_.rlike(_UUID), F.unhex(F.replace(id_, F.lit("-"), F.lit("")))).otherwise(F.concat(F.lit(_MARK), id_.cast("binary")))


def id_text(short: Column) -> Column:
    """The id that short_id was given."""
    digits = F.lower(F.hex(short))
    parts = [F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.length(short) == 16, F.concat_ws("-", *parts)).otherwise(
        F.substring(short, len(_MARK) + 1, 2**31 - 1).cast("string"))


def shorten(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: short_id(F.col(c)) for c in ids})


def restore(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: id_text(F.col(c)) for c in ids})
