"""Storage-independent interfaces for sources and tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.operators.updates import apply_updates, replace_groups, upsert_by_key
from contactweave.schema import RUN_ID
from contactweave.scratch import materialise

SourceFilter = Callable[[DataFrame], DataFrame]


class Source(ABC):
    """A readable data source."""

    is_cheap_to_reread = False

    @property
    @abstractmethod
    def address(self) -> str:
        """The canonical location of the data, identical for all sources that refer to it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current rows, with predicate pushdown and column pruning."""

    def look_up(self) -> DataFrame:
        """Read the current rows for a highly selective query, without the overhead of planning a partitioned read."""
        return self.read()

    def fetch(self, source_filter: SourceFilter | None = None) -> DataFrame:
        """Read the current rows for repeated use, applying ``source_filter`` if given.

        External stores are queried once and the result is materialised, so every pass also sees the same rows.
        """
        rows = source_filter(self.read()) if source_filter else self.read()
        return rows if self.is_cheap_to_reread else materialise(rows)

    def stream(self, schema: str) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        raise TypeError(f"A {type(self).__name__} cannot be read as a stream.")


class Table(Source):
    """A writable source. All writes are atomic.

    Concurrent writers are not supported.
    """

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been written to."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Append rows tagged with ``run_id``. Runs that are already stored are skipped, so retries are idempotent."""
        require_safe_identifier(run_id)
        if not self.holds_run(run_id):
            self._add_run(rows.select(F.lit(run_id).alias(RUN_ID), "*"), run_id)

    def read_run(self, run_id: str) -> DataFrame:
        """Return the rows appended by a run, without the run ID column."""
        return self.read().filter(F.col(RUN_ID) == run_id).drop(RUN_ID)

    def update(self, updates: DataFrame, key: str) -> None:
        """Update rows matching on ``key`` with the non-key columns of ``updates``, which must have one row per key."""
        self.replace(apply_updates(self.read(), updates, key))

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Replace rows matching on ``key`` and insert the rest. The key must be unique on both sides."""
        self.replace(upsert_by_key(self.read(), rows, key))

    def patch(self, updates: DataFrame, key: str) -> None:
        """Like ``update``, but for frequent small streaming updates: write volume is proportional to ``updates``."""
        self.update(updates, key)

    def replace_groups(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all stored rows matching ``keys`` with ``rows``. ``keys`` must be one column of distinct values."""
        self.replace(replace_groups(self.read(), keys, rows))

    @abstractmethod
    def holds_run(self, run_id: str) -> bool:
        """Return whether the run has already been appended."""

    @abstractmethod
    def _add_run(self, rows: DataFrame, run_id: str) -> None:
        """Write the rows of a run that has not been appended yet."""


def require_safe_identifier(name: str) -> str:
    """Validate that ``name`` is safe to use in a path or SQL statement, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must consist of letters, digits, '_' and '-', and begin with a letter or digit."
        )
    return name
