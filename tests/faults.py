"""Fault injection around journal commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from huddle.sources.folders import Journal


@contextmanager
def _inject_commit_failure(after: int, commit_first: bool) -> Iterator[None]:
    original_append = Journal.append
    call_counter = count()

    def append_or_fail(journal: Journal, entry: dict) -> None:
        should_fail = next(call_counter) >= after
        if commit_first or not should_fail:
            original_append(journal, entry)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Journal, "append", append_or_fail)
        yield


def fail_before_commit(after: int = 0):
    """Allow ``after`` commits, then fail the next once its data is written but before it is in the journal."""
    return _inject_commit_failure(after, commit_first=False)


def fail_after_commit(after: int = 0):
    """Allow ``after`` commits, then fail right after the next, before a stream can record it in its checkpoint."""
    return _inject_commit_failure(after, commit_first=True)
