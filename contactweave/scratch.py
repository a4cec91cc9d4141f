"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from contactweave.folders import Folder
from contactweave.session import is_local_mode, settings

_PARTITIONED_WRITE_SETTINGS = {
    # Spark sorts a task's rows by partition once this many writers are open; a boolean column needs only two.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Halve the default row group size so that two open writers buffer no more than one normally would.
    "parquet.block.size": str(64 * 2**20),
}
_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def new_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts until the application or its scope ends."""
    folder = Folder(spark, f"{_shared_folder(spark)}/contactweave-{uuid.uuid4().hex}")
    folder.make_temporary()
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so that streaming jobs do not accumulate them."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def keeping_last_folder() -> Iterator[None]:
    """Like ``scratch_scope``, but keep the last folder created, which holds the block's result."""
    with scratch_scope():
        yield
        result_folder = _scoped_folders.get().pop()
    _scoped_folders.get([]).append(result_folder)


def materialise(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back to truncate its lineage.

    ``split_by`` names a boolean partition column, which becomes the last column. Filters on it use partition pruning.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    with settings(spark, _PARTITIONED_WRITE_SETTINGS if split_by else {}):
        rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame for repeated reads, unless its sources are small enough that recomputing is cheaper."""
    return rows if is_broadcastable(rows) else materialise(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether every source behind the rows is within ``spark.sql.autoBroadcastJoinThreshold``.

    This looks at file sizes only and runs no job. A source of unknown size, such as a database table,
    counts as large.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        sources.apply(i).stats().sizeInBytes() <= threshold
        for i in range(sources.size())
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="contactweave-"))
    return sc.getCheckpointDir()
