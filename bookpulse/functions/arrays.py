"""Helpers for expressions over arrays.

Inside higher-order functions Spark evaluates expressions without
common-subexpression elimination, and a ``Column`` used twice in Python is
two copies of its expression tree. ``let`` binds a value to a lambda
variable once, so later uses are cheap variable references.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable."""
    return F.get(F.transform(F.array(value), body), 0)


_BUILT: dict = {}


def built_once(key, build: Callable[[], Column]) -> Column:
    """Build a large column expression once per Spark application and reuse it.

    Panel parsing and book metrics are expression trees of thousands of
    nodes; building one costs a round trip to the JVM per node. A ``Column``
    is an unresolved expression, so the same object can be used by any number
    of DataFrames of the application that built it.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    app = sc.applicationId if sc is not None else None
    k = (app, key)
    if k not in _BUILT:
        _BUILT[k] = build()
    return _BUILT[k]
