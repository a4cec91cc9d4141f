"""Resolve tables by name so that jobs are independent of the storage backend."""

from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from contactweave.folders import Folder
from contactweave.scratch import new_scratch_folder
from contactweave.sources.files import FileSource, FolderTable, PublishedTable
from contactweave.sources.table import (
    SourceFilter,
    Source,
    Table,
    require_safe_identifier,
)


class Catalog:
    """Resolves table names in the following order of precedence:

    1. the entry in ``tables``, such as a database table or a document collection;
    2. the table that a job has written or published to ``work_dir/<name>``;
    3. the read-only file or directory ``data_dir/<name>.parquet``.

    Without a ``work_dir``, jobs write to a scratch directory that lasts until the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        work_dir: str | None = None,
        tables: Mapping[str, Source] | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._given_work_dir = work_dir
        self._given_tables = dict(tables or {})
        self._tables = dict(self._given_tables)

    def read(self, name: str) -> DataFrame:
        return self.source(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def fetch(self, name: str, source_filter: SourceFilter | None = None) -> DataFrame:
        """Like ``read``, but materialise rows from a database or document store so it is queried only once."""
        return self.source(name).fetch(source_filter)

    def source(self, name: str) -> Source:
        if name in self._tables:
            return self._tables[name]
        if (
            self._given_work_dir
            and Folder(
                self.spark, f"{self._work_table(name).address}/_SUCCESS"
            ).exists()
        ):
            return PublishedTable(self.spark, self._work_table(name).address)
        if self._data_dir is None or (
            self._given_work_dir and self._work_table(name).exists()
        ):
            return self._work_table(name)
        return FileSource(
            self.spark, f"{self._data_dir}/{require_safe_identifier(name)}.parquet"
        )

    def publication(self, name: str, **table_options) -> Table:
        """Return an output for external consumers, by default a ``PublishedTable`` in ``work_dir`` with these options."""
        if name not in self._tables:
            self._tables[name] = PublishedTable(
                self.spark, self._work_table(name).address, **table_options
            )
        return self.output(name)

    def output(self, name: str) -> Table:
        """Return a writable output table."""
        if name not in self._tables:
            self._tables[name] = self._work_table(name)
        table = self._tables[name]
        if not isinstance(table, Table):
            raise ValueError(f"{name} can only be read.")
        return table

    def updatable(self, name: str) -> Table:
        """Return a table for in-place updates, using a copy in the work directory if the source is read-only."""
        source = self.source(name)
        if not isinstance(source, Table):
            working_copy = self._work_table(name)
            if not working_copy.exists():
                working_copy.replace(source.read())
            source = working_copy
        self._tables[name] = source
        return source

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location for the stream that writes to the named table."""
        if name in self._given_tables and not self._given_work_dir:
            raise ValueError(
                f"A stream into {name} needs a work folder, or each run would start from the beginning."
            )
        return f"{self._work_dir}/_checkpoints/{require_safe_identifier(name)}"

    def require_separate(self, inputs: Iterable[str], outputs: Iterable[str]) -> None:
        """Fail if writing one of the outputs would overwrite an input or another output."""
        inputs, outputs = list(inputs), list(outputs)
        addresses = {name: self.source(name).address + "/" for name in inputs}
        addresses |= {
            name: (self._tables.get(name) or self._work_table(name)).address + "/"
            for name in outputs
        }
        for output, other in [
            *combinations(outputs, 2),
            *[(output, name) for output in outputs for name in inputs],
        ]:
            if addresses[output].startswith(addresses[other]) or addresses[
                other
            ].startswith(addresses[output]):
                raise ValueError(
                    f"The output {output} would overwrite {other}, which the job also uses."
                )

    @cached_property
    def _work_dir(self) -> str:
        return self._given_work_dir or new_scratch_folder(self.spark)

    def _work_table(self, name: str) -> FolderTable:
        return FolderTable(
            self.spark, f"{self._work_dir}/{require_safe_identifier(name)}"
        )
