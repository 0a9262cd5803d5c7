"""Versioned serving tables that are replaced atomically while external systems read them."""

from pyspark.sql import DataFrame

from pacewright.sources.folders import Folder

_RELEASE_PREFIX = "release-"


def publish(df: DataFrame, folder: Folder) -> DataFrame:
    """Write a new release alongside the existing ones and return it, read back from storage.

    Nothing is overwritten: readers see the previous release until the new one is complete.
    """
    releases = _list_releases(folder)
    version = int(releases[-1].removeprefix(_RELEASE_PREFIX)) + 1 if releases else 1
    release_dir = folder / f"{_RELEASE_PREFIX}{version:08d}"
    df.write.parquet(release_dir.path)
    release_dir.mark("_PUBLISHED")
    return folder.spark.read.schema(df.schema).parquet(release_dir.path)


def read_published(folder: Folder) -> DataFrame:
    """Read the latest complete release."""
    for name in reversed(_list_releases(folder)):
        if (folder / name / "_PUBLISHED").exists():
            return folder.spark.read.parquet((folder / name).path)
    raise FileNotFoundError(f"nothing has been published in {folder.path}")


def _list_releases(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_RELEASE_PREFIX)]
