"""Change detection for plans and catalogs that are appended to or restated while a query runs."""

from collections.abc import Iterator, Sequence, Set
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pacewright.operators.frames import aggregate, checksum_expr
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import Journal
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    read_table,
    get_table_signature,
    get_time_column,
)


@dataclass(frozen=True)
class TableChanges:
    """A table's rows, its days or versions (``stamps``), and those ``changed`` since last use."""

    rows: DataFrame
    stamps: Sequence[str]
    changed: Set[str] = frozenset()


class WatchedTable:
    """An input table that is reloaded whenever its files change in any way.

    Each poll lists the files. The table is scanned only if they have changed, to compute a checksum
    per day or version. ``checksum_file`` stores the checksums this consumer has already processed.
    """

    def __init__(self, data_dir: DataDir, name: str, checksum_file: Folder):
        self._table = (checksum_file.spark, data_dir, name)
        self._column = get_time_column(name)
        self._memory = checksum_file
        self._signature = None

    @contextmanager
    def look(self) -> Iterator[TableChanges]:
        """Yield the table and its pending changes, marking them processed if the block succeeds."""
        signature = get_table_signature(*self._table)
        if signature is None or signature != self._signature:
            self._rows = read_table(*self._table)
            checksums_df = aggregate(
                self._rows, [self._column], checksum_expr(self._rows.columns)
            )
            self._digests = {
                f"{ts} {checksum}" for ts, checksum in checksums_df.collect() if ts
            }
            self._signature = signature
        changed = self._digests ^ {*self._memory.lines()}
        yield TableChanges(
            self._rows,
            sorted(_extract_timestamps(self._digests)),
            _extract_timestamps(changed),
        )
        if changed:
            self._memory.write_lines(sorted(self._digests))


class StreamedTable:
    """An input table ingested from a stream and stored partitioned by day or version."""

    def __init__(self, name: str, folder: Folder):
        self._journal = Journal(folder, SCHEMAS[name], get_time_column(name))
        self._look = self._read()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch. A batch replayed after a restart is reported as changed again."""
        self._look = self._read(
            {*self._look.changed, *self._journal.add(batch_df, batch_id)}
        )

    @contextmanager
    def look(self) -> Iterator[TableChanges]:
        """See :meth:`WatchedTable.look`."""
        yield self._look
        self._look = replace(self._look, changed=frozenset())

    def _read(self, changed: Set[str] = frozenset()) -> TableChanges:
        return TableChanges(
            self._journal.read().drop("load"), self._journal.partitions(), changed
        )


ChangingTable = WatchedTable | StreamedTable


def _extract_timestamps(checksum_lines: Set[str]) -> set[str]:
    return {line.split()[0] for line in checksum_lines}
