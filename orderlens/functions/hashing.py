"""Deterministic stand-ins for random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(c: Column | str, levels: int) -> Column:
    """An integer from 1 to ``levels`` that depends only on the value of ``c``.

    The first 32 bits of the MD5 digest of the value's text, modulo
    ``levels``, plus one. The same id always gets the same bucket, on any
    cluster and in any run, which a random draw would not.
    """
    c = F.col(c) if isinstance(c, str) else c
    digest_head = F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("long")
    return (digest_head % F.lit(levels) + F.lit(1)).cast("int")
