"""Atomic publishing of multiple tables."""

import hashlib
import json

from quayfacts.files import Location


class Editions:
    """Versioned table sets in ``editions/<name>``, with numbered manifests in ``published`` pointing to the current one.

    An edition is named by a hash of all its inputs, so one that readers may be using is never
    overwritten. Manifests are written atomically, so readers never see a mix of two editions.
    """

    def __init__(self, base_dir: Location):
        self._editions = base_dir / "editions"
        self._notes = base_dir / "published"

    def built_from(self, sources: dict) -> Location:
        """Return the edition directory for the given sources."""
        return (
            self._editions
            / hashlib.sha256(json.dumps(sources, sort_keys=True).encode()).hexdigest()[
                :16
            ]
        )

    def published(self) -> Location | None:
        """Return the directory of the currently published edition, or None if there is none."""
        manifest = self._note(self._notes.count("*.json")).read_note()
        return manifest and self._editions / manifest["edition"]

    def publish(self, edition: Location) -> None:
        """Make an edition the current one. All of its tables must be fully written."""
        current = self.published()
        if current is None or current.path != edition.path:
            self._note(self._notes.count("*.json") + 1).write_note(
                {"edition": edition.path.rpartition("/")[2]}
            )

    def _note(self, version: int) -> Location:
        return self._notes / f"{version:08d}.json"
