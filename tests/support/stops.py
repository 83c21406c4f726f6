"""Fault injection for simulating a cluster failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quayfacts.files import Location

INJECTED_FAILURE_MESSAGE = "stopped by the test"


class WriteFailureInjector:
    """Fails writes to selected paths. Other paths, and therefore other tests, are unaffected."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._paths: set[str] = set()
        original_write_note = Location.write_note
        original_write_parquet = DataFrameWriter.parquet

        def patched_write_note(location, metadata):
            self._check(location.path)
            original_write_note(location, metadata)

        def patched_write_parquet(writer, path):
            self._check(path)
            original_write_parquet(writer, path)

        monkeypatch.setattr(Location, "write_note", patched_write_note)
        monkeypatch.setattr(DataFrameWriter, "parquet", patched_write_parquet)

    @contextmanager
    def before_writing(self, path: Path) -> Iterator[None]:
        """Inject and expect a failure just before the block writes this metadata file or Parquet directory."""
        self._paths.add(str(path))
        try:
            with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
                yield
        finally:
            self._paths.remove(str(path))

    def _check(self, path: str) -> None:
        if path in self._paths:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
