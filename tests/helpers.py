"""Small helpers for building test frames and inspecting plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

PLAYER = "name string, age string, phone string, category string"
RATE_CARD = "Category string, Basepayment string"
TEAM = "phone string, city string, team string"
LINES = "source_file string, line_no bigint, value string, landed_at timestamp"


def bag(df, col: str | None = None) -> Counter:
    rows = df.collect()
    if col is not None:
        return Counter(r[col] for r in rows)
    return Counter(tuple(r) for r in rows)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fails(action, match: str = ""):
    """Assert that running ``action`` raises a Spark error mentioning ``match``."""
    with pytest.raises((PySparkException, Py4JJavaError)) as info:
        action()
    assert match in str(info.value)
