"""A small, versioned JSON document with atomic updates on any Hadoop file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

from forecourt.sources.files import create_text, find_last_entry, read_text

_LOCKS: dict[str, Lock] = {}


@dataclass(frozen=True)
class CommitLog:
    """Writes each version atomically as an immutable, numbered file in `folder`.

    Commits are thread-safe within one application. Separate applications must not commit concurrently.
    """

    spark: SparkSession
    folder: str

    def read(self, version: int | None = None) -> dict:
        """Read the given or latest version of the document, including its `version` key. Version 0 is empty."""
        if version is None:
            version = int(
                (
                    find_last_entry(self.spark, self.folder, "*.json") or "0"
                ).removesuffix(".json")
            )
        return {
            **(
                json.loads(read_text(self.spark, self._file(version)))
                if version
                else {}
            ),
            "version": version,
        }

    @contextmanager
    def changing(self) -> Iterator[dict]:
        """Yield the latest document for editing, then commit it as the next version unless the block raises."""
        with _LOCKS.setdefault(self.folder, Lock()):
            document = self.read()
            yield document
            document["version"] += 1
            create_text(
                self.spark,
                self._file(document["version"]),
                json.dumps(document, indent=1),
            )

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
