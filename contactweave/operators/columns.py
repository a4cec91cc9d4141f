"""Column renaming and validation helpers for joining multiple sources."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name once. Renaming by position avoids collisions between ``x`` and ``p_x``."""
    return df.toDF(*[prefix + name for name in df.columns])


def disambiguate_columns(
    sources: Mapping[str, DataFrame], shared: str
) -> list[DataFrame]:
    """Prefix duplicate column names, except ``shared``, with their source's label."""
    name_counts = Counter(
        name.lower() for df in sources.values() for name in df.columns
    )
    used_names = set(name_counts)

    def make_unique_name(label: str, name: str) -> str:
        if name.lower() == shared.lower() or name_counts[name.lower()] == 1:
            return name
        while name.lower() in used_names:
            name = f"{label}_{name}"
        used_names.add(name.lower())
        return name

    return [
        df.toDF(*[make_unique_name(label, name) for name in df.columns])
        for label, df in sources.items()
    ]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so a later filter does not recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def validate_join_keys(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> None:
    """Fail fast if a join key is missing or has an incompatible type that would be cast on every row."""
    left_type = _get_key_type(left, left_key)
    right_type = _get_key_type(right, right_key)
    both_numeric = isinstance(left_type, NumericType) and isinstance(
        right_type, NumericType
    )
    if left_type != right_type and not both_numeric:
        raise TypeError(
            f"Cannot match {left_key} ({left_type.simpleString()}) "
            f"with {right_key} ({right_type.simpleString()})."
        )


def _get_key_type(df: DataFrame, name: str) -> DataType:
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field.dataType
    raise ValueError(
        f"The key column {name} is missing; there are only: {', '.join(df.columns)}."
    )
