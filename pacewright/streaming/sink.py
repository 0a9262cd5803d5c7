"""Shared helpers for building, running and coordinating ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Condition

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pacewright.sources.folders import Folder


class StateUpdateCoordinator:
    """Coalesce updates from multiple queries that write to the same state.

    Batches can be journaled concurrently, but never during an update. An update waits for in-flight
    journal writes, so it includes those batches and their own updates have nothing to recompute.
    """

    def __init__(self):
        self._quiet = Condition()
        self._arriving = 0

    @contextmanager
    def arrival(self) -> Iterator[None]:
        """Hold a shared lock while the caller journals a batch and records what it invalidates."""
        with self._quiet:
            self._arriving += 1
        try:
            yield
        finally:
            with self._quiet:
                self._arriving -= 1
                self._quiet.notify_all()

    @contextmanager
    def update(self) -> Iterator[None]:
        """Hold an exclusive lock on the journals and the state."""
        with self._quiet:
            self._quiet.wait_for(lambda: not self._arriving)
            yield


def build_foreach_batch_writer(
    stream_df: DataFrame,
    folder: Folder,
    query_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch``.

    The caller sets the trigger and starts the query. The checkpoint is stored alongside the output
    tables. On restart, Spark replays the unfinished batch with the same id, so ``process_batch``
    must be idempotent.
    """
    checkpoint = folder / "checkpoints" / query_name
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(process_batch)


@contextmanager
def running(
    writers: Iterable[DataStreamWriter], seconds: float
) -> Iterator[list[StreamingQuery]]:
    """Start the queries and stop them when the context exits.

    ``seconds`` is the trigger interval. If it is 0, they process the available data and terminate.
    """
    if seconds < 0:
        raise ValueError(f"cannot look for input every {seconds} seconds")
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
            stack.callback(queries[-1].stop)
        yield queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]
