"""Helpers for injecting job failures and inspecting the files left on disk."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from pacewright.sources.folders import Folder


@contextmanager
def stop_after(owner, method: str, call: int = 1, when=lambda *args: True):
    """Inject a failure after the nth matching call to a method, and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args) and next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def list_data_files(folder: Folder) -> set[str]:
    """Return the relative paths of all Parquet files under the folder.

    Every write generates new file names, so equal sets mean that nothing was rewritten.
    """
    return {
        str(path.relative_to(folder.path))
        for path in Path(folder.path).rglob("*.parquet")
    }
