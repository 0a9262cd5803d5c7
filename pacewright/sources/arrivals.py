"""Streaming file sources for incrementally reading input directories."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacewright.sources.folders import Folder
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    conform_to_schema,
    resolve_table_name,
    resolve_table_path,
)

# Maximum input size per micro-batch, regardless of backlog. Files are never split across batches.
MAX_BATCH_BYTES = 16 * 2**30


def read_file_stream(
    data_dir: DataDir, name: str, memory: Folder, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an input in place as a file stream, including all files regardless of age.

    Spark tracks files by name only. A single-file table can only grow by being rewritten, which
    the stream would not detect, so a changed file raises ``ValueError``. ``memory`` is a per-query
    metadata directory that records the file's size and modification time.
    """
    reader = memory.spark.readStream.options(
        maxFileAge="100000d", maxBytesPerTrigger=batch_bytes
    )
    if catalog_name := resolve_table_name(data_dir, name):
        return conform_to_schema(reader.table(str(catalog_name)), name)
    source = Folder(memory.spark, resolve_table_path(data_dir, name))
    path = source.path
    if source.is_file():
        if memory.names() not in ([], [source.signature()]):
            raise ValueError(
                f"{path} has changed since it was streamed; make it a folder and add files to it"
            )
        memory.mark(source.signature())
        # The file source requires a directory or a glob, so use a glob matching only this file.
        path = re.sub(".$", r"[\g<0>]", path)
    return reader.schema(SCHEMAS[name]).parquet(path)


def catch_up(
    query: Callable[[DataFrame], DataStreamWriter],
    data_dir: DataDir,
    name: str,
    memory: Folder,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Run a streaming query over an input's unprocessed files, then stop."""
    writer = query(read_file_stream(data_dir, name, memory, batch_bytes))
    writer.trigger(availableNow=True).start().awaitTermination()
