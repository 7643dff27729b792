"""Load IDs, the idempotency keys that let topics and stores detect duplicate writes."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class LoadId:
    """Identifies a streaming micro-batch or a named batch load by its `writer` and `sequence` number."""

    writer: str
    sequence: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.writer):
            raise ValueError(
                f"a writer's name must be usable in a folder name: {self.writer!r}"
            )

    def __str__(self) -> str:
        return f"{self.writer}-{self.sequence}"
