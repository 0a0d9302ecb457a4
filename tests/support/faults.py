"""Fault injection for failing a job at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tillhouse.sources.store import TableStore


@contextmanager
def stopping_after_writing(table, occasion=1):
    """Inject and expect a failure right after the nth write of `table`'s files, where n is `occasion` (1-based)."""
    original_write = TableStore._write
    write_counter = count(1)

    def write_then_fail(store, change):
        result = original_write(store, change)
        if change.table == table and next(write_counter) == occasion:
            raise RuntimeError("made-up power cut")
        return result

    with patch.object(TableStore, "_write", write_then_fail), pytest.raises(
        Exception, match="made-up power cut"
    ):
        yield
