"""Atomic replacement of directory contents, so readers never see a partial write."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from typing import Any

from quarterlake.session import generate_unique_token
from quarterlake.sources import storage

POINTER_FILE = "_current.json"
EDITION_PREFIX = "edition-"

# Names of the editions created by this process, keyed by root. Only these are eligible for deletion.
_MADE_IN_THIS_RUN: defaultdict[str, list[str]] = defaultdict(list)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of immutable versions (editions), with a pointer file referencing the current ones.

    A writer populates a new subdirectory and then atomically replaces the pointer. A failed write
    leaves only an orphaned subdirectory, and queries on the previous edition keep running.
    A run deletes its own editions once neither the current nor the previous commit references them. Editions
    from earlier runs are never deleted; :meth:`superseded` lists them. Concurrent writers are not supported.
    """

    root: str

    def path(self, edition: str) -> str:
        """Return the path of the given edition."""
        return f"{self.root}/{edition}"

    def new_name(self) -> str:
        """Generate and register a unique name for an edition the caller is about to write."""
        name = EDITION_PREFIX + generate_unique_token()
        _MADE_IN_THIS_RUN[self.root].append(name)
        return name

    def current(self) -> dict[str, Any] | None:
        """Return the latest commit metadata, or None if nothing has been published."""
        pointer_json = self._pointer()
        return json.loads(pointer_json) if pointer_json else None

    def current_path(self) -> str:
        """Return the path of the current edition."""
        metadata = self.current()
        if metadata is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}.")
        return self.path(metadata["edition"])

    def superseded(self) -> list[str]:
        """List the paths of unreferenced editions: replaced, abandoned or still being written."""
        pointer_json = self._pointer()
        names = (entry.base_name for entry in storage.list_folder(self.root))
        return [
            self.path(name)
            for name in names
            if name.startswith(EDITION_PREFIX) and name not in pointer_json
        ]

    def publish(self, **metadata: Any) -> None:
        """Atomically commit ``metadata`` to the pointer file, then clean up this run's expired editions."""
        previous_pointer = self._pointer()
        storage.write_atomically(
            self.path(POINTER_FILE), [json.dumps(metadata, indent=1).encode()]
        )
        self.reclaim(spared=previous_pointer)

    def reclaim(self, spared: str = "") -> int:
        """Delete this run's editions not referenced by the current pointer or ``spared``; return the bytes freed."""
        references = self._pointer() + spared
        created_editions = _MADE_IN_THIS_RUN[self.root]
        freed_bytes = 0
        for name in [name for name in created_editions if name not in references]:
            freed_bytes += storage.remove_folder(self.path(name))
            created_editions.remove(name)
        return freed_bytes

    def _pointer(self) -> str:
        return storage.read_text(self.path(POINTER_FILE)) or ""
