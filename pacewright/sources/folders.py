"""Helpers for the cluster's shared file system and scratch storage for intermediate results."""

import atexit
import tempfile
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from pathlib import PurePosixPath

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, Row, SparkSession

_PARALLEL_REQUESTS = 8


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        # Reusing the FileSystem handle avoids most of the JVM calls needed to open a path.
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._path_class(child.path)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def is_same(self, other: "Folder") -> bool:
        return self._fs.makeQualified(self._path).equals(
            other._fs.makeQualified(other._path)
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def signature(self) -> str:
        """Return a fingerprint of the file's size and modification time."""
        status = self._fs.getFileStatus(self._path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            path.name for path in self._paths(self._fs.listStatus(self._path))
        )

    def children_holding(self, name: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain an entry called ``name``."""
        matches = self._fs.globStatus(self._path.suffix(f"/*/{name}"))
        return sorted(path.parent.name for path in self._paths(matches))

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def mark(self, *names: str) -> None:
        """Create empty marker files. Parquet readers skip names that begin with ``_``."""
        raw_fs = self._unchecked_files()

        def create_marker(name: str) -> None:
            raw_fs.create(self._path.suffix(f"/{name}")).close()

        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            list(pool.map(create_marker, names))

    def write(self, content: bytes) -> None:
        """Write a small file at this path, overwriting any existing one."""
        stream = self._unchecked_files().create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def lines(self) -> list[str]:
        """Return the complete lines of a small text file, or an empty list if it does not exist."""
        if not self.exists():
            return []
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode().split("\n")[:-1]
        finally:
            stream.close()

    def write_lines(self, lines: Iterable[str]) -> None:
        self.write("".join(f"{line}\n" for line in lines).encode())

    def _unchecked_files(self):
        """Return the raw file system, avoiding local ``.crc`` files a crash could leave stale."""
        gateway = self.spark.sparkContext._gateway
        checksummed = is_instance_of(
            gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        return self._fs.getRawFileSystem() if checksummed else self._fs

    def _paths(self, statuses) -> list[PurePosixPath]:
        """Convert file statuses to paths in bulk, avoiding several JVM calls per entry."""
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        path_seq = getattr(self.spark._jvm, "scala.collection.mutable.ArraySeq").make(
            paths
        )
        return [
            PurePosixPath(path) for path in path_seq.mkString("\n").split("\n") if path
        ]


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder, which goes when the program ends.
    A cluster has to name one, because its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="pacewright-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        root = temp_dir.name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def resolve_state_folder(spark: SparkSession, state_dir: str | None = None) -> Folder:
    """Return ``state_dir`` if given, otherwise a unique path under the shared root."""
    return Folder(
        spark, state_dir or f"{get_shared_root(spark)}/pacewright-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a directory under the shared root that is deleted when the application exits."""
    folder = resolve_state_folder(spark).create()
    folder._fs.deleteOnExit(folder._path)
    return folder


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Stage a large DataFrame as Parquet in shared storage for repeated scans."""
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and evaluate named aggregate expressions over the result.

    An ``Observation`` would avoid the second scan, but it is delivered by the listener bus, which
    drops events on a busy cluster and would leave the job hanging indefinitely.
    """
    materialized_df = materialize(df)
    return materialized_df, materialized_df.selectExpr(*metric_exprs).first()
