"""A Parquet table with a commit log for atomic, idempotent writes.

Each write goes to its own directory and becomes visible once a numbered commit file references it. The commit
file also stores the writer's high-water marks, so data and progress are committed atomically.

    <path>/data/part-<id>/      immutable plain Parquet
    <path>/commits/<n>.json     commit file for the n-th write
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import StructType

from everthen.sources.files import Folder

# Writer ID -> offset, such as a streaming batch ID. A write whose marks were already reached is a duplicate.
HighWaterMarks = Mapping[str, int]
Transform = Callable[[DataFrame], DataFrame]

_COMPACTION_THRESHOLD = 16


class ConcurrentModificationError(RuntimeError):
    """This write conflicts with a concurrent change to the table. It is safe to retry."""


@dataclass(frozen=True)
class TablePart:
    """A staged data directory. It is not part of the table until it is committed."""

    name: str
    rows: int
    schema: StructType


@dataclass(frozen=True)
class TableSnapshot:
    """Table state after `number` commits. `parts` maps directories to row counts; `schema` is None without a table."""

    number: int = 0
    created_in: int = 0
    schema: StructType | None = None
    parts: Mapping[str, int] = field(default_factory=dict)
    marks: HighWaterMarks = field(default_factory=dict)

    def has_reached(self, marks: HighWaterMarks | None) -> bool:
        return any(
            writer in self.marks and self.marks[writer] >= offset
            for writer, offset in (marks or {}).items()
        )

    @property
    def is_fragmented(self) -> bool:
        """Whether there are too many parts and they total at least twice the largest, which amortizes compaction."""
        return len(self.parts) > _COMPACTION_THRESHOLD and sum(
            self.parts.values()
        ) >= 2 * max(self.parts.values())


class ParquetTable:
    """A table of Parquet directories with atomic, exactly-once commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._last_seen = TableSnapshot()

    @property
    def path(self) -> str:
        return self._folder.path

    def contents(self) -> TableSnapshot:
        snapshot = self._last_seen
        while self._folder.exists(name := _commit_file_name(snapshot.number + 1)):
            commit = json.loads(self._folder.read_text(name))
            base = (
                snapshot
                if commit["created_in"] == snapshot.created_in
                else TableSnapshot()
            )
            retained = {
                part: row_count
                for part, row_count in base.parts.items()
                if part not in commit["replaces"]
            }
            schema = commit["schema"] and StructType.fromJson(commit["schema"])
            marks = base.marks | commit["marks"]
            snapshot = TableSnapshot(
                snapshot.number + 1,
                commit["created_in"],
                schema,
                retained | commit["adds"],
                marks,
            )
        self._last_seen = snapshot
        return snapshot

    def exists(self) -> bool:
        return self.contents().schema is not None

    def existing(self) -> TableSnapshot:
        snapshot = self.contents()
        if snapshot.schema is None:
            raise FileNotFoundError(f"there is no finished table at {self.path}")
        return snapshot

    def read(self, snapshot: TableSnapshot | None = None) -> DataFrame:
        snapshot = snapshot or self.existing()
        return self._read(snapshot.parts, snapshot.schema)

    def read_part(self, part: TablePart) -> DataFrame:
        return self._read([part.name], part.schema)

    def read_notes(self, schema: str) -> DataFrame:
        """Read the notes attached to commits since the table was created."""
        created_in = self.existing().created_in
        commits = self.spark.read.schema(
            f"created_in bigint, note struct<{schema}>"
        ).option("pathGlobFilter", "*.json")
        commits = commits.json(self._folder.path_of("commits"))
        return commits.filter(
            (col("created_in") == created_in) & isnotnull("note")
        ).select("note.*")

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self.commit(TablePart("", 0, schema))

    def append(
        self,
        df: DataFrame,
        marks: HighWaterMarks | None = None,
        reduce: Transform | None = None,
    ) -> None:
        """Append rows unless `marks` were already reached. If given, `reduce` is used to compact a fragmented table."""
        if not self.contents().has_reached(marks):
            self.commit(self.stage(df), marks=marks)
        if reduce and (snapshot := self.contents()).is_fragmented:
            self.commit(self.stage(reduce(self.read(snapshot))), instead_of=snapshot)

    def stage(self, df: DataFrame) -> TablePart:
        name = self._folder.new_name("data/part")
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            self._folder.path_of(name)
        )
        return TablePart(name, observation.get["rows"], df.schema)

    def commit(
        self,
        part: TablePart,
        *,
        instead_of: TableSnapshot | None = None,
        marks: HighWaterMarks | None = None,
        note: Mapping[str, Any] | None = None,
        may_create: bool = True,
    ) -> bool:
        """Commit a staged part. Returns False if `marks` identify it as a duplicate write.

        Args:
            instead_of: the snapshot this part was derived from and replaces. Its parts are deleted if this
                process wrote them. Parts appended since that snapshot are preserved.
        """
        replaced = instead_of.parts if instead_of else {}
        while not (latest := self.contents()).has_reached(marks):
            if latest.schema is None and (instead_of or not may_create):
                raise ConcurrentModificationError(f"{self.path} was dropped")
            if not replaced.keys() <= latest.parts.keys():
                raise ConcurrentModificationError(
                    f"{self.path} was rewritten by another job"
                )
            replaces_all = instead_of and len(replaced) == len(latest.parts)
            if (
                latest.schema
                and not replaces_all
                and latest.schema.simpleString() != part.schema.simpleString()
            ):
                raise ConcurrentModificationError(
                    f"{self.path} has the columns {latest.schema.simpleString()}"
                )
            commit = {
                "created_in": latest.created_in or latest.number + 1,
                "schema": part.schema.jsonValue(),
                "note": note,
            }
            commit |= {
                "adds": {part.name: part.rows} if part.rows else {},
                "replaces": replaced,
                "marks": marks or {},
            }
            if self._folder.create_text(
                _commit_file_name(latest.number + 1), json.dumps(commit)
            ):
                for name in replaced if part.rows else [*replaced, part.name]:
                    self._folder.remove_if_own(name)
                return True
        return False

    def drop(self) -> list[str]:
        """Drop the table and its high-water marks, and delete the directories this process wrote. Idempotent.

        Returns the orphaned directories written by other runs, which are left for their owner to delete.
        """
        tombstone = {
            "created_in": 0,
            "schema": None,
            "adds": {},
            "replaces": {},
            "marks": {},
        }
        while (snapshot := self.contents()).schema is not None:
            self._folder.create_text(
                _commit_file_name(snapshot.number + 1), json.dumps(tombstone)
            )
        orphaned_dirs = [f"data/{child}" for child in self._folder.children("data")]
        return [
            self._folder.path_of(name)
            for name in orphaned_dirs
            if not self._folder.remove_if_own(name)
        ]

    def _read(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._folder.path_of, parts))


def _commit_file_name(version: int) -> str:
    return f"commits/{version:012d}.json"
