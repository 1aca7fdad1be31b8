"""Small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(x)` with x bound to `value`, so that it is computed once however often x occurs."""
    return F.element_at(F.transform(F.array(value), use), 1)
