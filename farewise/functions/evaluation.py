"""Expressions that work out a costly value a single time.

Spark evaluates a value again at each place that names it inside a condition.
Reading one from a JSON body is costly, so these helpers bind it to the
variable of a higher-order function instead. A projection with such a function
is also compiled into many small methods, each of which the JVM optimises; one
generated method for a long list of checks would be too large for that and run
interpreted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def only_if(value: Column, holds: Callable[[Column], Column]) -> Column:
    """``value`` where ``holds(value)`` is true, else null."""
    return F.get(F.filter(F.array(value), lambda v: holds(v)), F.lit(0))
