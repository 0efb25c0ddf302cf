"""Fault injection helpers that simulate a crash or a concurrent writer at a given table write."""

from collections.abc import Callable
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from gaugehouse.sources.files import Folder


@contextmanager
def stopped_at_write(number: int):
    """Fail the wrapped job's ``number``-th table write and assert that the error propagates.

    The failure occurs after the data files are written but before they are committed.
    """
    write_counter = count(1)
    original_create_text = Folder.create_text

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(write_counter) == number:
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def overtaken_at_write(number: int, other_job: Callable[[], object]):
    """Run ``other_job`` to completion just before the wrapped job commits its ``number``-th table write."""
    write_counter = count(1)
    original_create_text = Folder.create_text

    def create_after_other_job(folder: Folder, name: str, text: str) -> None:
        if next(write_counter) == number:
            other_job()
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_after_other_job):
        yield
    assert next(write_counter) > number
