"""Test helper for verifying that an operation does not read existing data files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(folder: str | Path) -> Iterator[None]:
    """Temporarily corrupt the existing Parquet files in `folder`, restoring them on exit."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder).rglob("part-*.parquet")
    }
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"no Parquet file")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
