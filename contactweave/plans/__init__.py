"""Predefined queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``.

The directory is never modified. Queries that update or publish tables work on copies in a scratch directory,
giving a dry run of the job. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and
the tests check that both return the same results.
"""

from pyspark.sql import DataFrame, SparkSession

from contactweave.schema import BRIDGE, DOCUMENTS, MAPPING, PROFILES
from contactweave.sources.catalog import Catalog

JOIN_CHAIN_TABLES = (MAPPING, BRIDGE, PROFILES, DOCUMENTS)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return Catalog(spark, data_dir).read(name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables from ``data_dir`` in the given order."""
    return [load_table(spark, data_dir, name) for name in names]
