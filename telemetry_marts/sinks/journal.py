"""A lightweight, durable journal of job progress."""

from __future__ import annotations

import json
import uuid
from collections import deque
from typing import Any

from telemetry_marts.files import SharedPath

# A writer retains this many of its own entries, to keep listings fast for long-running streams.
OWN_ENTRIES_KEPT = 100


class Journal:
    """A directory of sequentially numbered JSON files, where the latest holds the current state.

    Each entry is written to a temporary file and then renamed, so readers never see a partial
    entry. Concurrent writers are not supported.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder
        self._own_entries: deque[SharedPath] = deque()

    def latest(self) -> dict[str, Any] | None:
        latest_name = self._folder.last_name("*.json")
        return (
            json.loads((self._folder / latest_name).read_text())
            if latest_name
            else None
        )

    def add(self, content: dict[str, Any]) -> None:
        latest_name = self._folder.last_name("*.json")
        sequence_number = (
            int(latest_name.removesuffix(".json")) + 1 if latest_name else 1
        )
        entry_path = self._folder / f"{sequence_number:012d}.json"
        temp_path = self._folder / f"{uuid.uuid4().hex}.draft"
        temp_path.write_text(json.dumps(content))
        temp_path.move_to(entry_path)
        self._own_entries.append(entry_path)
        if len(self._own_entries) > OWN_ENTRIES_KEPT:
            self._own_entries.popleft().remove()
