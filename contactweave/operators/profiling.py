"""Data profiling for the source tables: row counts, columns and column statistics."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contactweave.functions.text import abbreviate
from contactweave.operators.columns import named, union_all


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and columns. All tables are counted in one job."""
    return union_all(
        df.select(
            F.lit(source).alias("source"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(", ".join(df.columns)).alias("column_names"),
        )
        for source, df in tables.items()
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and distinct counts per column, plus the empty count and maximum length for string columns.

    All statistics are derived from value counts. Columns of the same data type are counted in a single shuffle.
    """
    columns = [
        (source, column) for source, df in tables.items() for column in df.schema
    ]
    cells_by_type = defaultdict(lambda: defaultdict(list))
    for column_id, (source, column) in enumerate(columns):
        cell = F.struct(
            F.lit(column_id).alias("number"), named(column.name).alias("value")
        )
        cells_by_type[column.dataType][source].append(cell)
    summaries = [
        _compute_column_stats(
            union_all(
                tables[source].select(F.inline(F.array(*cells)))
                for source, cells in by_source.items()
            )
        )
        for by_source in cells_by_type.values()
    ]
    # An empty table produces no cells, but its columns must still appear in the output.
    column_ids = (
        summaries[0]
        .sparkSession.range(len(columns), numPartitions=1)
        .selectExpr("int(id) as number")
    )

    def lookup_metadata(values: list) -> Column:
        return F.lit(values)[F.col("number")]

    is_string = lookup_metadata(
        [isinstance(column.dataType, StringType) for _, column in columns]
    )
    return column_ids.join(union_all(summaries), "number", "left").select(
        lookup_metadata([source for source, _ in columns]).alias("source"),
        lookup_metadata([column.name for _, column in columns]).alias("column_name"),
        *[
            F.zeroifnull(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ],
        F.when(is_string, F.zeroifnull("empty_count")).alias("empty_count"),
        "max_length",
    )


def truncate_strings(df: DataFrame, width: int = 20) -> DataFrame:
    """Truncate long string values for display."""
    string_cols = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    return df.withColumns(
        {name: abbreviate(named(name), width) for name in string_cols}
    )


def _compute_column_stats(cells: DataFrame) -> DataFrame:
    length_expr = (
        "length(value)"
        if isinstance(cells.schema["value"].dataType, StringType)
        else "int(null)"
    )
    value_counts = cells.groupBy("number", "value").count()
    return value_counts.groupBy("number").agg(
        F.expr("sum(count) as row_count"),
        F.expr("sum(count) filter (where value is null) as null_count"),
        F.expr("count(value) as distinct_count"),
        F.expr(f"sum(count) filter (where {length_expr} = 0) as empty_count"),
        F.expr(f"max({length_expr}) as max_length"),
    )
