"""Fault injection for simulating a job crash just before a write is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from termsieve.sources.filesystem import FileSystem


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_before_finishing(table: str) -> Iterator[None]:
    """Fail writes to the ``table`` directory after all rows, but before the commit marker."""
    original_touch = FileSystem.touch

    def touch_or_fail(fs: FileSystem, path: str) -> None:
        if f"/{table}/v" in path:
            raise Stopped(path)
        original_touch(fs, path)

    with patch.object(FileSystem, "touch", touch_or_fail):
        yield
