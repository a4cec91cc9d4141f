"""Sort keys for selecting one row per group with ``min_by`` and ``max_by``.

These functions use partial aggregation before the shuffle, so they are safe for groups of any size.
Within a struct, nulls sort first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build an ascending sort key over the given columns, with nulls last."""
    return F.struct(
        *[
            F.struct(F.isnull(column).alias("absent"), column).alias(column)
            for column in columns
        ]
    )


def descending_sort_key(column: Column | str) -> Column:
    """Build a descending sort key for an integer column. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(column)
