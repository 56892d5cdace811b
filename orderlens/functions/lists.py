"""Comma-separated id lists as typed by customers (``'4, 1'``, ``'6 , 10'``, ``'4,'``).

Lists stay strings in the source tables and become arrays inside a query, so
splitting runs in generated JVM code with no Python in the way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token names an id only when it is a plain run of decimal digits.
WHOLE_NUMBER = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Split a list on commas and trim spaces from each token.

    Empty tokens survive: ``''`` gives ``['']`` and ``'4,'`` gives ``['4', '']``.
    A NULL list gives NULL.
    """
    return F.transform(F.split(_col(c), ",", -1), lambda t: F.trim(t))


def token_id(t: Column) -> Column:
    """The integer a token spells, or NULL for ``''``, ``'null'``, ``'4;1'`` and the like."""
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def token_ids(c: Column | str) -> Column:
    """Tokens of a list as integers, NULL where a token is not a whole number."""
    return F.transform(tokens(c), token_id)


def clean_ids(c: Column | str) -> Column:
    """Whole-number ids of a list in list order; ``[]`` for a NULL list."""
    ids = F.filter(token_ids(c), lambda x: x.isNotNull())
    return F.coalesce(ids, F.array().cast("array<int>"))


def is_blank(c: Column | str) -> Column:
    """NULL or exactly the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def occurrences(arr: Column, value: Column) -> Column:
    """How often ``value`` occurs in ``arr`` (0 for a NULL array)."""
    return F.coalesce(F.size(F.filter(arr, lambda x: x == value)), F.lit(0))
