"""Build a catalog from a TOML config file. See the README for an example."""

import os
import re
import tomllib
from pathlib import Path

from pyspark.sql import SparkSession

from contactweave.sources.catalog import Catalog
from contactweave.sources.database import Database
from contactweave.sources.documents import Collection
from contactweave.sources.files import FileSource
from contactweave.sources.jdbc import JdbcTable


def read_settings(path: str) -> dict:
    """Load a TOML file, expanding ``${NAME}`` environment variables so secrets can stay out of the file."""
    return _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def open_catalog(
    spark: SparkSession,
    data_dir: str | None = None,
    work_dir: str | None = None,
    database: dict | None = None,
    collections: dict | None = None,
    files: dict | None = None,
) -> Catalog:
    """Build a catalog from settings. The parameters match the config file's top-level keys."""
    tables = _build_jdbc_tables(spark, **database) if database else {}
    tables |= {
        name: Collection(spark, **config)
        for name, config in (collections or {}).items()
    }
    tables |= {
        name: FileSource(spark, **config) for name, config in (files or {}).items()
    }
    return Catalog(spark, data_dir, work_dir, tables)


def _build_jdbc_tables(
    spark: SparkSession, schema: str, tables: dict, **connection_options
) -> dict:
    database = Database(**connection_options)
    return {
        name: JdbcTable(spark, database, schema, **{"name": name, **config})
        for name, config in tables.items()
    }


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ValueError(
            f"The settings use the environment variable {name}, which is not set."
        )
    return os.environ[name]
