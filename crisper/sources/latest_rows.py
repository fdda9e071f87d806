"""A merge-on-read table that returns the latest row per key and supports incremental upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.operators.ordering import latest
from crisper.sources import files
from crisper.sources.store import Store

TIER = "tier"


@dataclass(frozen=True)
class LatestRows:
    """Appends each batch to the `recent` tier and deduplicates by key on read.

    The `recent` tier is compacted when it exceeds `max_recent_files`. The `settled` tier is only
    rewritten once `recent` reaches the same size, keeping rewrite cost proportional to the volume
    of changes. Replaying a batch only adds duplicates, which are dropped on read.
    """

    store: Store
    table: str
    keys: Sequence[str]
    order: Sequence[str]
    max_recent_files: int = 64
    # Average file size at which compacting the recent tier on its own is no longer worthwhile.
    file_bytes: int = 8 * 2**20

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._resolved(self.store.read(self.table))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert a batch. An older row never replaces a newer one, regardless of arrival order."""
        recent_df = self._resolved(updates_df).withColumn(TIER, F.lit("recent"))
        self.store.write_unshuffled(self.table, recent_df, "append", [TIER])
        file_count, total_bytes = self._usage("recent")
        if file_count <= self.max_recent_files:
            return
        if total_bytes >= self._usage("settled")[1]:
            self._fold(["settled", "recent"])
        elif total_bytes < file_count * self.file_bytes:
            self._fold(["recent"])

    def _fold(self, tiers: list[str]) -> None:
        """Compact the given tiers into the first one, keeping the latest row per key."""
        latest_df = self._resolved(self.store.read_partitions(self.table, TIER, tiers))
        compacted_df = latest_df.withColumn(TIER, F.lit(tiers[0]))
        self.store.replace_partitions(self.table, compacted_df, TIER, tiers)

    def _resolved(self, df: DataFrame) -> DataFrame:
        return latest(df.drop(TIER), self.keys, self.order)

    def _usage(self, tier: str) -> tuple[int, int]:
        return files.get_disk_usage(
            self.store.spark, f"{self.store.path(self.table)}/{TIER}={tier}"
        )
