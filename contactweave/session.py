"""Spark session configuration and runtime environment helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let AQE use a shuffled hash join, which avoids sorting, when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # RocksDB allows streaming state (one entry per username) to exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply any recommended settings that are not already set. They do not affect query results."""
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def process_in_utc(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the driver JVM's time zone to UTC. Remote executors need ``-Duser.timezone=UTC`` instead.

    For databases other than PostgreSQL, Spark passes timestamps in the JVM's time zone, where DST can shift them.
    """
    time_zone_class = getattr(spark._jvm, "java.util.TimeZone")
    previous_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("UTC"))
    try:
        yield
    finally:
        time_zone_class.setDefault(previous_zone)
