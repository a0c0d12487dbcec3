"""A merge-on-read Parquet table whose upsert cost scales with the batch size rather than the table size.

Each upsert writes only its own rows, sorted by key, to a new folder, then commits the list of active folders to the
table's journal. Readers deduplicate those folders by key, so a partial write is never visible and can be retried.
Filters on key columns are pushed down and skip most files.

Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from tillscope.functions.columns import any_of, null_to_false
from tillscope.plans.combine import join_dimension
from tillscope.plans.ranking import first_per_key
from tillscope.sources import filesystem, journal

_MOST_SOUGHT_KEYS = 256


@dataclass(frozen=True)
class _DataFolder:
    """A folder holding a single load, or several compacted loads up to and including ``load``."""

    name: str
    load: int
    row_count: int
    note: Any


def _list_active_folders(spark: SparkSession, path: str) -> list[_DataFolder]:
    return [
        _DataFolder(**fields)
        for fields in journal.read_last_entry(spark, f"{path}/_journal") or []
    ]


def superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List a keyed table's inactive folders. A retention job may delete them while no load is running."""
    active_names = tuple(folder.name for folder in _list_active_folders(spark, path))
    return [
        load_dir
        for load_dir in filesystem.glob_paths(spark, f"{path}/load-*")
        if not load_dir.endswith(active_names)
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with ``keys`` as its primary key.

    Duplicate keys resolve to the row with the highest ``precedence`` values, with ties broken by the latest
    load. Folders are compacted when a read would otherwise have to merge more than ``max_folders`` of them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    max_folders: int = 16

    def next_load(self) -> int:
        """Return the next load number, or 0 if the table does not exist yet."""
        folders = self._folders()
        return folders[-1].load + 1 if folders else 0

    def last_note(self) -> Any:
        """Return the metadata committed with the latest load, if any."""
        folders = self._folders()
        return folders[-1].note if folders else None

    def read(self, before_load: int | None = None) -> DataFrame:
        """Read the current snapshot. A job that may be retrying the last load passes ``before_load`` to exclude it."""
        return self._visible(self._winners(self._folders(before_load)))

    def read_touched(
        self,
        batch: DataFrame,
        before_load: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Like `read`, but return only rows that match ``batch`` on the first key column.

        Small key sets are pushed down as equality predicates to skip Parquet pages. Large sets would hit most
        pages anyway, so they use a semi join. ``where`` is also pushed down, before deduplication: if it matches
        a row, it must match every later version of that key.
        """
        key = self.keys[0]
        batch_keys = batch.select(key).distinct()
        collected_keys = batch_keys.take(_MOST_SOUGHT_KEYS + 1)

        def prefilter(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            if len(collected_keys) > _MOST_SOUGHT_KEYS:
                return join_dimension(df, batch_keys, key, "left_semi")
            return df.filter(any_of(col(key) == value for (value,) in collected_keys))

        return self._visible(self._winners(self._folders(before_load), prefilter))

    def upsert(
        self,
        df: DataFrame,
        *,
        remove_where: Column | None = None,
        load: int | None = None,
        note: Any = None,
    ) -> int:
        """Insert or replace rows by key, leaving other keys unchanged, and return the number of keys written.

        Without ``precedence``, keys in ``df`` must be unique. Rows matching ``remove_where`` are written as
        tombstones that delete their key. Passing the latest load number as ``load`` overwrites that load.
        ``note`` is any JSON-serializable metadata and is committed atomically with the rows.
        """
        next_load = self.next_load()
        load = next_load if load is None else load
        if load < next_load - 1:
            raise ValueError(
                f"Cannot repeat load {load}: {self.path} already holds load {next_load - 1}."
            )
        return self._add(
            self._with_room(self._folders(before_load=load)),
            df,
            load,
            remove_where,
            note,
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of keys written."""
        return self._add([], df, self.next_load())

    def _add(
        self,
        existing: list[_DataFolder],
        df: DataFrame,
        load: int,
        remove_where: Column | None = None,
        note: Any = None,
    ) -> int:
        if self.precedence:
            df = first_per_key(df, self.keys, *map(desc, self.precedence))
        is_tombstone = (
            lit(False) if remove_where is None else null_to_false(remove_where)
        )
        new_folder = self._write(
            df.withColumns({"_removed": is_tombstone, "_load": lit(load)}), load, note
        )
        journal.append_entry(
            self.spark,
            f"{self.path}/_journal",
            [asdict(folder) for folder in [*existing, new_folder]],
        )
        return new_folder.row_count

    def _folders(self, before_load: int | None = None) -> list[_DataFolder]:
        folders = _list_active_folders(self.spark, self.path)
        return [
            folder
            for folder in folders
            if before_load is None or folder.load < before_load
        ]

    def _stored_rows(self, folders: Sequence[_DataFolder]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _removed boolean, _load bigint"
        )
        return reader.parquet(*(f"{self.path}/{folder.name}" for folder in folders))

    @staticmethod
    def _visible(deduplicated: DataFrame) -> DataFrame:
        return deduplicated.filter(~col("_removed")).drop("_removed", "_load")

    def _winners(
        self,
        folders: Sequence[_DataFolder],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df = prefilter(self._stored_rows(folders))
        if len(folders) < 2:
            return df
        return first_per_key(df, self.keys, *map(desc, [*self.precedence, "_load"]))

    def _with_room(self, folders: list[_DataFolder]) -> list[_DataFolder]:
        """Compact the newest folders if needed, including an older one only if they total at least half its size."""
        if len(folders) < max(self.max_folders, 2):
            return folders
        start = len(folders) - 2
        while (
            start > 0
            and 2 * sum(folder.row_count for folder in folders[start:])
            >= folders[start - 1].row_count
        ):
            start -= 1
        compacted = self._winners(folders[start:])
        if start == 0 and not self.precedence:
            compacted = compacted.filter(~col("_removed"))
        return [
            *folders[:start],
            self._write(compacted, folders[-1].load, folders[-1].note),
        ]

    def _write(self, df: DataFrame, load: int, note: Any) -> _DataFolder:
        name = f"load-{load:09d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        columns = [
            col(field.name).cast(field.dataType)
            for field in self._stored_rows([]).schema
        ]
        sorted_df = (
            df.select(*columns)
            .repartitionByRange(*self.keys)
            .sortWithinPartitions(*self.keys)
        )
        sorted_df.observe(observation, count("*").alias("row_count")).write.parquet(
            f"{self.path}/{name}"
        )
        return _DataFolder(name, load, observation.get["row_count"], note)
