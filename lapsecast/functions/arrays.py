"""Array helpers that keep query plans efficient."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, concat, explode, when


def conditional_array(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array from (condition, value) pairs, including only the values whose condition is true.

    Unlike ``filter`` and ``array_compact``, this does not disable whole-stage code generation.
    """
    return concat(
        *(
            array_repeat(value, when(condition, 1).otherwise(0))
            for condition, value in cases
        )
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator for ``withColumn``, so it is evaluated once per row.

    The optimizer inlines a regular expression into every filter and lambda function that references it,
    so an expensive one is recomputed many times per row. Generator output is not inlined.
    """
    return explode(array(value))
