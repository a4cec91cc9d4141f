"""JDBC database access and dialect-specific SQL."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from contactweave.session import is_local_mode

SETTINGS_PREFIX = "spark.contactweave.jdbc."


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates. The defaults target PostgreSQL."""

    rename_table: str = "ALTER TABLE {table} RENAME TO {name}"
    comparable_text: str = "{column}"
    has_arrays: bool = True


# Spark stores strings in Derby as CLOB, which must be cast for comparison. The dot keeps trailing spaces significant.
_DIALECTS = {
    "derby": Dialect(
        "RENAME TABLE {table} TO {name}",
        "CAST({column} || '.' AS VARCHAR(32672))",
        has_arrays=False,
    )
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as user and password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def kind(self) -> str:
        """The database type from the JDBC URL, such as ``postgresql``."""
        return self.url.split(":")[1]

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.kind, Dialect())

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single database transaction. No rows pass through Spark."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, spark: SparkSession, schema: str, table: str) -> bool:
        with closing(self._connect(spark)) as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            with closing(
                metadata.getTables(None, fold_case(schema), fold_case(table), None)
            ) as rs:
                while rs.next():
                    if (rs.getString("TABLE_SCHEM"), rs.getString("TABLE_NAME")) == (
                        fold_case(schema),
                        fold_case(table),
                    ):
                        return True
        return False

    def _connect(self, spark: SparkSession):
        """Connect through Spark's JDBC connection factory so that drivers supplied with ``--jars`` are found."""
        jvm = spark._jvm
        parameters = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(parameters)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        return dialect.createConnectionFactory(options).apply(-1)


def session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.contactweave.jdbc.url``, ``.user`` and ``.password``.

    If no URL is set, fall back to an in-memory instance of Spark's bundled Derby. It is visible only to the
    driver process, so the fallback requires local mode.
    """
    settings = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in ("url", "user", "password")
    }
    url = settings.pop("url")
    if url:
        return Database(url, {name: value for name, value in settings.items() if value})
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database("jdbc:derby:memory:contactweave;create=true")


@contextmanager
def temporary_table_name(
    spark: SparkSession, database: Database, schema: str
) -> Iterator[str]:
    """Yield a unique table name, and drop the table with that name on exit if it exists."""
    name = f"contactweave_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        if database.has_table(spark, schema, name):
            database.execute(spark, f"DROP TABLE {schema}.{name}")
