"""Exactly-once upserts into Parquet, with a cost that scales with the load size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronopanel.sources.storage import list_dir, touch

# Number of parts at one compaction level that are merged into a single part at the next level.
FAN_IN = 8


def _count_covered_loads(load_number: int) -> int:
    """Return how many loads this load's part covers: the largest power of `FAN_IN` that divides `load_number`."""
    return (
        1
        if load_number % FAN_IN
        else FAN_IN * _count_covered_loads(load_number // FAN_IN)
    )


def _parts(last_load: int, after: int = 0) -> list[int]:
    """Return the numbers of the parts that cover the loads in (`after`, `last_load`]."""
    return (
        [*_parts(last_load - _count_covered_loads(last_load), after), last_load]
        if last_load > after
        else []
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, where `combine` merges the rows of multiple loads into the current table state.

    Load n writes only its own rows to `folder/parts/n`, followed by a commit marker in `folder/applied`; uncommitted
    parts are ignored. Every eighth load also compacts the previous seven parts, every 64th the seven larger parts
    too, and so on. Readers therefore open few parts, and each row is rewritten a logarithmic number of times. Committed
    parts are immutable, so writes never affect concurrent readers. Only one writer may run at a time.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the merged table, which is empty before the first load."""
        parts = _parts(len(self.applied()))
        return self.combine(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def apply(self, load_id: str, changes_df: DataFrame) -> bool:
        """Upsert `changes_df`, which must already be combined. Return False if this load was already applied."""
        applied_ids = self.applied()
        if load_id in applied_ids:
            return False
        load_number = len(applied_ids) + 1
        if parts_to_compact := _parts(
            load_number - 1, after=load_number - _count_covered_loads(load_number)
        ):
            changes_df = self.combine(
                self._read(parts_to_compact).unionByName(changes_df)
            )
        changes_df.write.mode("overwrite").parquet(self._path(load_number))
        touch(self.spark, f"{self.folder}/applied/{load_id}")
        return True

    def superseded_paths(self) -> list[str]:
        """Return the paths of parts superseded by compaction. They can be deleted once no reader uses them."""
        last_load = len(self.applied())
        return [
            self._path(part_number)
            for part_number in sorted(set(range(1, last_load)) - set(_parts(last_load)))
        ]

    def applied(self) -> list[str]:
        """Return the IDs of all committed loads."""
        return list_dir(self.spark, f"{self.folder}/applied")

    def _path(self, part_number: int) -> str:
        return f"{self.folder}/parts/{part_number}"

    def _read(self, parts: list[int]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, parts))
