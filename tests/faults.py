"""Fault injection helpers that simulate a node failure at a specific point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ebbtide.sources.filesystem import FileSystem


@contextmanager
def fail_before_commit(table: str) -> Iterator[None]:
    """Fail a write to ``table`` just before its commit marker, and assert that the block raises."""
    original_create = FileSystem.create

    def create_or_fail(fs: FileSystem, path: str, text: str = "") -> None:
        if f"/{table}/" in path and "_COMMITTED" in path:
            raise OSError("stopped on purpose")
        original_create(fs, path, text)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(FileSystem, "create", create_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
