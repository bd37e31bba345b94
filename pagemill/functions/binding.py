"""Bind intermediate values in column expressions to avoid repeated evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches or inside
    higher-order functions, so a regex or JSON parse would otherwise run once per reference.
    """
    return transform(array(value), lambda x: body(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter. Spark does not push a
    filter on a generator's output below the generator.
    """
    return explode(array(value))
