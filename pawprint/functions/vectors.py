"""Column expressions over ``array<double>`` vectors.

They are built-in higher-order functions, so they run inside the JVM next to
the scan. Wide products against many models at once go through the batched
NumPy scorer in :mod:`pawprint.operators.svm` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def l2_norm(v) -> Column:
    """Euclidean norm of a vector."""
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x * x))


def nonzero_count(v) -> Column:
    """Number of entries different from zero."""
    return F.size(F.filter(_col(v), lambda x: x != 0.0))


def vector_sum(v) -> Column:
    """Sum of all entries."""
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(v) -> Column:
    """Sum of squared entries."""
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x * x)
