"""Optimizer barriers that prevent an expensive expression from being evaluated more than once per row.

Spark inlines a column's expression into every filter on that column. It never pushes such a filter
through a generator, so wrapping the expression in a single-row generator blocks predicate pushdown.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def evaluate_once(value: Column) -> Column:
    """Return the value unchanged, evaluating it once per row. Only one such column is allowed per ``select``."""
    return explode(array(value))


def unpack_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, all of which are null if the struct is null."""
    return inline(array(struct))
