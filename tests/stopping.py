"""Fault injection: fail a job after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from barcast.sources.tables import Table


@contextmanager
def stopped_at_commit(name: str) -> Iterator[None]:
    """Inject a failure into the next commit to table `name` and assert that the job raises it."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args) -> None:
        if table.path.endswith(f"/{name}"):
            raise RuntimeError("stopped on purpose")
        original_commit(table, *args)

    with mock.patch.object(Table, "_commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
