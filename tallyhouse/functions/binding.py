"""Let-bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` with ``value`` computed once, however often ``body`` references it.

    Spark does no subexpression elimination inside array lambdas, so an expensive value would be recomputed at each use.
    """
    return transform(array(value), body)[0]
