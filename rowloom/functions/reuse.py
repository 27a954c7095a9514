"""Helpers to evaluate an expensive expression once, where Catalyst would inline it at every use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a ``withColumn`` or ``select`` expression so downstream filters do not recompute it."""
    return F.explode(F.array(value))
