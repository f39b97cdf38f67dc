"""Fault injection that fails a job just before or just after it commits a version."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from shelfscope.sources.folders import Folder

FAILURE_POINTS = ("before", "after")


@contextmanager
def stopped_at_save(moment: str, saves_allowed: int = 0) -> Iterator[None]:
    """Let ``saves_allowed`` saves succeed, then fail the job before or after the next one."""
    original_write_text = Folder.write_text
    save_counter = count()

    def write_text_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = next(save_counter) >= saves_allowed
        if moment == "after" or not should_fail:
            original_write_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", write_text_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
