"""Upserts into a plain Parquet table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import Journal, PartitionedTable


class MergedTable:
    """A table with one row per key, into which each load is merged exactly once.

    ``merge_fn`` reduces its input to one row per key, and must be commutative and associative.
    Each load is journaled and then merged into the affected partitions. If a run fails between the
    two steps, it is unknown which partitions already include the load, so the next upsert rebuilds
    the affected partitions from the journal.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_col: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._current = PartitionedTable(folder / "current", schema, partition_col)
        self._journal = Journal(folder / "journal", schema, partition_col)
        self._begun = folder / "begun"
        self._merged = folder / "merged"
        self._merge = merge_fn

    def read(self) -> DataFrame:
        return self._current.read()

    def upsert(self, updates_df: DataFrame, load_id: str | int) -> None:
        """Insert new keys and update existing ones. Loads already committed are skipped."""
        load_id = str(load_id)
        committed_loads = set(self._merged.names())
        if load_id in committed_loads:
            return
        incomplete_loads = set(self._begun.names()) - committed_loads
        self._begun.mark(load_id)
        partitions = set(self._journal.add(updates_df, load_id, cluster=False))
        if incomplete_loads:
            partitions.update(*map(self._journal.partitions_of, incomplete_loads))
            combined_df = self._journal.read(partitions).drop("load")
        else:
            incoming_df = (
                self._journal.read(partitions)
                .filter(f"load = '{load_id}'")
                .drop("load")
            )
            combined_df = self._current.read(partitions).unionByName(incoming_df)
        if partitions:
            self._current.replace(self._merge(combined_df))
        for merged_id in incomplete_loads | {load_id}:
            self._merged.mark(merged_id)


class LayeredTable:
    """A merge-on-read :class:`MergedTable` for cases where any load would touch every partition.

    Each numbered batch is stored as a separate delta layer, and layers are merged at read time.
    After ``compact_every`` batches they are compacted into a single base layer, which alternates
    between two locations so that an interrupted compaction leaves the previous base intact.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self._layers = PartitionedTable(
            folder / "layers", f"{schema}, layer string", "layer"
        )
        self._added = folder / "added"
        self._compacted = folder / "compacted"
        self._merge = merge_fn
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        base_layer = f"base{len(self._compacted.names()) % 2}"
        return self._merge(
            self._layers.read([base_layer, *self._recent()]).drop("layer")
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. Batches already committed are skipped."""
        if not (self._added / str(batch_id)).exists():
            self._store(updates_df, str(batch_id))
            self._added.mark(str(batch_id))
        if len(delta_layers := self._recent()) >= self._compact_every:
            self._store(self.read(), f"base{(len(self._compacted.names()) + 1) % 2}")
            self._compacted.mark(max(delta_layers, key=int))

    def _recent(self) -> list[str]:
        last_compacted_id = max(map(int, self._compacted.names()), default=-1)
        return [name for name in self._added.names() if int(name) > last_compacted_id]

    def _store(self, df: DataFrame, layer: str) -> None:
        self._layers.replace(df.withColumn("layer", F.lit(layer)), cluster=False)
