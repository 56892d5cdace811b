"""Canonical forms of free-text codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five plans of the subscription service, in their canonical spelling.
PLANS = ["trial", "basic monthly", "pro monthly", "pro annual", "churn"]
PAID_PLANS = ["basic monthly", "pro monthly", "pro annual"]


def canonical_code(c: Column | str) -> Column:
    """Trim spaces and lower-case, so ``' PRO ANNUAL'`` reads ``'pro annual'``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
