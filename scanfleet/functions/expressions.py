"""Generic expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` with ``value`` bound to a lambda variable.

    Binding intermediate values this way keeps the expression linear in size:
    when Catalyst substitutes this column into a pushed-down filter, nothing is
    copied, whereas reusing a Column object would copy its whole tree at every
    use.
    """
    return F.get(F.transform(F.array(value), body), 0)
